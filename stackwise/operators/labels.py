"""Trip detection and time-to-failure labels over run frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwise.operators import runs
from stackwise.schemas import (
    CELLS_PER_STACK,
    DEFAULT_HORIZON,
    HORIZONS,
    RUN_KEY,
    TIME,
    TRIP_CELL_VOLTAGE,
    TRIP_MIN_WATER_FLOW,
    TRIP_TANK_PRESSURE,
)

FAILURE_CAP = 1000.0


def trip_reason_expr(voltage: Column | None = None) -> Column:
    """Name of the last violated safety rule, in rule order; NULL when none is violated.

    Rules: average cell voltage above the limit ('over_voltage'), water flow
    below the minimum ('low_water'), tank pressure above the limit
    ('over_pressure'). NULL inputs never violate.
    """
    v = F.col("stack_voltage") if voltage is None else voltage
    return (
        F.when(F.col("tank_pressure") > TRIP_TANK_PRESSURE, F.lit("over_pressure"))
        .when(F.col("water_flow") < TRIP_MIN_WATER_FLOW, F.lit("low_water"))
        .when(v / CELLS_PER_STACK > TRIP_CELL_VOLTAGE, F.lit("over_voltage"))
    )


def detect_trips(df: DataFrame, key: str = RUN_KEY, time: str = TIME, chunk_rows: int = runs.rolling.CHUNK_ROWS) -> DataFrame:
    """Latch the safety trip per run: ``tripped`` from the first violation on,
    ``trip_reason`` = the reason of the latest violating row so far.

    Runs are scanned in chunks; each chunk starts from the latch and last
    reason of the earlier chunks of its run.
    """
    staged = runs.chunked(df, 0, chunk_rows, key, time).withColumn("_reason", trip_reason_expr())
    violated = F.when(F.col("_reason").isNotNull(), 1).otherwise(0)
    carry = runs.chunk_carry(
        staged,
        {"_c_trip": F.max(violated), "_c_reason": F.max_by("_reason", F.when(F.col("_reason").isNotNull(), F.col(runs.POS)))},
        {
            "_carry_trip": F.max("_c_trip").over(runs.earlier_chunks(key)),
            "_carry_reason": F.last("_c_reason", ignorenulls=True).over(runs.earlier_chunks(key)),
        },
        key,
    )
    running = runs.running_in_chunk(key)
    out = staged.join(carry, on=[key, runs.CHUNK], how="inner").withColumns(
        {
            "tripped": F.greatest(F.max(violated).over(running), F.coalesce(F.col("_carry_trip"), F.lit(0))),
            "trip_reason": F.coalesce(F.last("_reason", ignorenulls=True).over(running), F.col("_carry_reason")),
        }
    )
    return runs.own_rows(out).drop("_reason", "_carry_trip", "_carry_reason")


def with_trip_time(df: DataFrame, key: str = RUN_KEY, time: str = TIME, flag: str = "is_tripped") -> DataFrame:
    """Add ``trip_time``: the least time of the run with the trip flag set (NULL if never)."""
    return runs.with_run_stats(df, {"trip_time": F.min(F.when(F.col(flag) == 1, F.col(time)))}, key)


def label_time_to_failure(df: DataFrame, key: str = RUN_KEY, time: str = TIME) -> DataFrame:
    """Keep the pre-trip rows of tripping runs with ``trip_time`` and ``time_to_failure``."""
    return (
        with_trip_time(df, key, time)
        .filter(F.col(time) < F.col("trip_time"))
        .withColumn("time_to_failure", F.col("trip_time") - F.col(time))
    )


def horizon_labels(df: DataFrame, horizons=HORIZONS, default: int = DEFAULT_HORIZON, ttf: str = "time_to_failure") -> DataFrame:
    """``will_fail`` (default horizon) and ``will_fail_{h}s``: 1 when 0 < ttf <= h."""

    def flag(h: int) -> Column:
        return F.when((F.col(ttf) > 0) & (F.col(ttf) <= h), 1).otherwise(0)

    return df.withColumns({"will_fail": flag(default), **{f"will_fail_{h}s": flag(h) for h in horizons}})


def build_training_labels(df: DataFrame, key: str = RUN_KEY, time: str = TIME) -> DataFrame:
    """Tripping runs' pre-trip frames with time to trip and will-fail flags."""
    return horizon_labels(label_time_to_failure(df, key, time))


def keep_failed_runs(df: DataFrame, key: str = RUN_KEY, flag: str = "is_tripped") -> DataFrame:
    """Every frame of the runs that trip at some point."""
    tripping = df.filter(F.col(flag) == 1).select(key).distinct()
    return df.join(tripping, on=key, how="left_semi")


def label_heuristic_ttf(df: DataFrame, key: str = RUN_KEY, time: str = TIME) -> DataFrame:
    """Severity-based time to failure over whole runs.

    0 once tripped; while a fault is active, the remaining run time scaled by
    (1 - severity) with run duration = last time + 1; +Infinity otherwise.
    """
    staged = runs.with_run_stats(df, {"_duration": F.max(time) + 1}, key)
    heuristic = F.greatest(F.lit(0.0), (F.col("_duration") - F.col(time)) * (1 - F.col("fault_severity")))
    ttf = (
        F.when(F.col("is_tripped") == 1, F.lit(0.0))
        .when(F.col("fault_active") == 1, heuristic)
        .otherwise(F.lit(float("inf")))
    )
    return staged.withColumn("time_to_failure", ttf).drop("_duration")


def fault_onset(
    labelled: DataFrame, cap: float = FAILURE_CAP, key: str = RUN_KEY, time: str = TIME, ttf: str = "time_to_failure",
    chunk_rows: int = runs.rolling.CHUNK_ROWS,
) -> DataFrame:
    """Per run, the first time (never the run's first row) where ttf falls below
    the previous row's ttf and below ``cap``; runs without one are dropped."""
    staged = runs.chunked(labelled.select(key, time, ttf), 1, chunk_rows, key=key, time=time)
    staged = staged.withColumn("_prev_ttf", F.lag(ttf, 1).over(runs.in_chunk(key)))
    cond = (F.col(runs.POS) > 1) & (F.col(ttf) < F.col("_prev_ttf")) & (F.col(ttf) < cap)
    return (
        staged.filter(~F.col(runs.HALO))
        .groupBy(key)
        .agg(F.min(F.when(cond, F.col(time))).alias("onset_time"))
        .filter(F.col("onset_time").isNotNull())
    )
