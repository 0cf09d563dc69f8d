"""Row-level operators over run frames: derived measures, cell statistics, ratios, rules.

All are native column expressions, so they run unchanged on batch and streaming
DataFrames and fuse into one generated stage with the scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwise.functions import cells as cellfx
from stackwise.functions import physics as phys
from stackwise.schemas import CELLS, CELLS_PER_STACK

# Rule-baseline limits: current (A), stack temperature (C), tank pressure (bar), cell spread (V).
RULE_MAX_CURRENT = 2.0
RULE_MAX_TEMPERATURE = 60.0
RULE_MAX_TANK_PRESSURE = 25.0
RULE_MAX_CELL_SPREAD = 0.5


def process_metrics(df: DataFrame) -> DataFrame:
    """Recompute ``h2_o2_ratio``, ``power`` and ``efficiency`` from the raw measures.

    ``efficiency`` keeps the plant's historic unit (a per-second energy over
    watts); ``efficiency_fraction`` = 3600 x it is the same figure as a fraction.
    """
    power = phys.process_power(F.col("stack_voltage"), F.col("stack_current"))
    efficiency = phys.process_efficiency(F.col("h2_flow_rate"), power)
    return df.withColumns(
        {
            "h2_o2_ratio": phys.process_ratio(F.col("h2_flow_rate"), F.col("o2_flow_rate")),
            "power": power,
            "efficiency": efficiency,
            "efficiency_fraction": F.lit(3600.0) * efficiency,
        }
    )


def expand_cells(df: DataFrame, array_col: str = "cells", n: int = CELLS_PER_STACK) -> DataFrame:
    """Cell array -> ``cell_i_voltage`` columns, a missing or NULL element read as 0.0."""
    return df.withColumns(
        {f"cell_{i}_voltage": F.coalesce(F.get(F.col(array_col), i - 1), F.lit(0.0)) for i in range(1, n + 1)}
    )


CELL_MEAN = "_cell_mean"


def with_cell_mean(df: DataFrame, cells: list[str] = CELLS) -> DataFrame:
    """Stage the row mean of the cells, which the cell statistics below refer to."""
    return df.withColumn(CELL_MEAN, cellfx.cell_mean(cells))


def cell_spread_exprs(cells: list[str] = CELLS) -> dict[str, Column]:
    """Needs :func:`with_cell_mean`."""
    return {
        "cell_voltage_spread": cellfx.cell_spread(cells),
        "cell_voltage_std": cellfx.cell_sample_std(cells, F.col(CELL_MEAN)),
    }


def cell_shape_exprs(cells: list[str] = CELLS) -> dict[str, Column]:
    """Needs :func:`with_cell_mean`."""
    return {
        "cell_voltage_skew": cellfx.cell_skew(cells, F.col(CELL_MEAN)),
        "cell_voltage_kurt": cellfx.cell_kurtosis(cells, F.col(CELL_MEAN)),
    }


def cell_deviation_exprs(cells: list[str] = CELLS) -> dict[str, Column]:
    """Needs :func:`with_cell_mean`."""
    return {c.replace("_voltage", "_deviation"): F.col(c) - F.col(CELL_MEAN) for c in cells}


def cyclic_time_exprs(time: str = "timestamp", period: float = 600.0) -> dict[str, Column]:
    angle = F.lit(2 * math.pi) * F.col(time) / period
    return {"time_sin": F.sin(angle), "time_cos": F.cos(angle)}


def _nonzero(x: Column) -> Column:
    return F.when(x != 0, x)


def domain_ratio_exprs() -> dict[str, Column]:
    """Electrochemical ratios used as model features."""
    v, i = F.col("stack_voltage"), F.col("stack_current")
    return {
        "h2_o2_ratio_deviation": F.abs(F.col("h2_o2_ratio") - 2),
        "current_density": i / 5,
        "voltage_efficiency": F.lit(1.23) * 5 / _nonzero(v),
        "flow_imbalance": F.abs(F.col("h2_flow_rate") - 2 * F.col("o2_flow_rate")),
        "power_factor": F.col("power") / _nonzero(v * i + 0.000001),
    }


def cell_spread(df: DataFrame, cells: list[str] = CELLS) -> DataFrame:
    return with_cell_mean(df, cells).withColumns(cell_spread_exprs(cells)).drop(CELL_MEAN)


def cell_shape(df: DataFrame, cells: list[str] = CELLS) -> DataFrame:
    return with_cell_mean(df, cells).withColumns(cell_shape_exprs(cells)).drop(CELL_MEAN)


def cell_deviation(df: DataFrame, cells: list[str] = CELLS) -> DataFrame:
    return with_cell_mean(df, cells).withColumns(cell_deviation_exprs(cells)).drop(CELL_MEAN)


def cyclic_time(df: DataFrame, time: str = "timestamp", period: float = 600.0) -> DataFrame:
    return df.withColumns(cyclic_time_exprs(time, period))


def domain_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns(domain_ratio_exprs())


def rule_alarm_expr(cells: list[str] = CELLS) -> Column:
    """The simple rule baseline; a NULL input makes its own condition false."""
    cond = (
        F.coalesce(F.col("stack_current") > RULE_MAX_CURRENT, F.lit(False))
        | F.coalesce(F.col("stack_temperature") > RULE_MAX_TEMPERATURE, F.lit(False))
        | F.coalesce(F.col("tank_pressure") > RULE_MAX_TANK_PRESSURE, F.lit(False))
        | F.coalesce(cellfx.cell_spread(cells) > RULE_MAX_CELL_SPREAD, F.lit(False))
    )
    return F.when(cond, 1).otherwise(0)


def rule_alarm(df: DataFrame) -> DataFrame:
    return df.withColumn("rule_alarm", rule_alarm_expr())


def physics_residuals(df: DataFrame) -> DataFrame:
    """Measured minus expected voltage, gas flows, water flow and current."""
    i = F.col("stack_current")
    h2_expected = phys.expected_h2_flow(i)
    return df.withColumns(
        {
            "voltage_residual": F.col("stack_voltage") - phys.expected_stack_voltage(i),
            "h2_residual": F.col("h2_flow_rate") - h2_expected,
            "o2_residual": F.col("o2_flow_rate") - F.lit(phys.O2_PER_H2) * h2_expected,
            "water_residual": F.col("water_flow") - F.lit(phys.WATER_PER_AMP_REF) * i / phys.I_REF,
            "current_residual": i - phys.expected_current(F.col("irradiance")),
        }
    )


def order_frames(df: DataFrame, key: str = "run_id", time: str = "timestamp", partitions: int | None = None) -> DataFrame:
    """Frames in (run, time) order for output: a range partitioning on (run, time)
    sorted within partitions, so no single task sorts the whole table."""
    ranged = df.repartitionByRange(partitions, key, time) if partitions else df.repartitionByRange(key, time)
    return ranged.sortWithinPartitions(key, time)


def union_runs(*dfs: DataFrame) -> DataFrame:
    """Append frame tables, keeping repeated rows (columns matched by name)."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def threshold_scores(df: DataFrame, threshold: float = 0.5, score: str = "score") -> DataFrame:
    """``predicted`` = 1 when the score is strictly above the threshold (NULL gives 0)."""
    return df.withColumn("predicted", F.when(F.col(score) > threshold, 1).otherwise(0))


def calibrate_devices(df: DataFrame) -> DataFrame:
    """Cell voltage, resistance and Faraday efficiency of each device, fitted to its healthy frames.

    The line of cell voltage on current is NULL with fewer than two currents.
    """
    healthy = (F.col("fault_active") == 0) & (F.col("is_tripped") == 0)
    current = F.when(healthy, F.col("stack_current"))
    x = F.when(F.col("stack_voltage").isNotNull(), current)
    y = F.when(x.isNotNull(), F.col("stack_voltage") / phys.N_CELLS)
    flows = current.isNotNull() & F.col("h2_flow_rate").isNotNull()
    expected = F.sum(F.when(flows, phys.expected_h2_flow(current) / phys.ETA_FARADAY))
    fits = F.min(x) < F.max(x)
    fitted = df.groupBy("electrolyser_id").agg(
        F.count(x).alias("n_rows"), F.when(fits, F.regr_intercept(y, x)).alias("reversible_voltage"), F.when(fits, F.regr_slope(y, x)).alias("ohmic_resistance"),
        F.when(fits, F.sqrt(F.greatest(F.lit(0.0), F.regr_syy(y, x) - F.regr_slope(y, x) * F.regr_sxy(y, x)) / F.count(x))).alias("rmse"),
        F.when(expected > 0, F.try_divide(F.sum(F.when(flows, F.col("h2_flow_rate"))), expected)).alias("faraday_efficiency"),
    )
    near = lambda name, nominal, share: F.abs(F.col(name) - nominal) <= share * nominal
    return fitted.withColumn("in_range", near("reversible_voltage", phys.U_REV, 0.02) & near("ohmic_resistance", phys.R_CELL, 0.05))
