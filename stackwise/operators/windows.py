"""Window operators over runs: rolling statistics, lags, gradients, warm-up, alarms.

Every window is ``partitionBy(key).orderBy(time)``, so all of them share one
hash exchange by run and one sort; a row frame of ``n`` is the row and up to
``n - 1`` earlier rows. Windows never cross runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stackwise.functions import physics as phys
from stackwise.operators import frames as frame_ops
from stackwise.operators import rolling, runs
from stackwise.operators.prefix import global_position
from stackwise.schemas import CELLS, RUN_KEY, SENSORS, TIME, TIME_BUCKET_COL

DEFAULT_WINDOWS = (10, 30, 60)
DEFAULT_LAGS = (1, 5, 10)
POSITION = "_row_position"


def run_window(key: str = RUN_KEY, time: str = TIME) -> WindowSpec:
    return Window.partitionBy(key).orderBy(time)


def trailing(n: int, key: str = RUN_KEY, time: str = TIME) -> WindowSpec:
    """The row and up to ``n - 1`` earlier rows of its run."""
    return run_window(key, time).rowsBetween(-(n - 1), 0)


def whole_run(key: str = RUN_KEY) -> WindowSpec:
    return Window.partitionBy(key)


def with_position(df: DataFrame, key: str = RUN_KEY, time: str = TIME) -> DataFrame:
    """Add the 1-based row position of each frame within its run."""
    return df.withColumn(POSITION, F.row_number().over(run_window(key, time)))


def rolling_mean_exprs(cols, windows, key=RUN_KEY, time=TIME) -> dict[str, Column]:
    return {f"{c}_mean_{n}s": F.avg(c).over(trailing(n, key, time)) for c in cols for n in windows}


def rolling_std_exprs(cols, windows, key=RUN_KEY, time=TIME) -> dict[str, Column]:
    return {f"{c}_std_{n}s": F.stddev_samp(c).over(trailing(n, key, time)) for c in cols for n in windows}


def rolling_extrema_exprs(cols, windows, key=RUN_KEY, time=TIME) -> dict[str, Column]:
    out = {}
    for c in cols:
        for n in windows:
            out[f"{c}_min_{n}s"] = F.min(c).over(trailing(n, key, time))
            out[f"{c}_max_{n}s"] = F.max(c).over(trailing(n, key, time))
    return out


def rolling_slope_exprs(cols, windows, key=RUN_KEY, time=TIME) -> dict[str, Column]:
    """Least-squares slope of each value on row position; NULL under two values.

    Needs :data:`POSITION` (see :func:`with_position`). ``regr_slope`` skips
    pairs with a NULL value, so positions stay those of the original rows.
    """
    return {
        f"{c}_slope_{n}s": F.regr_slope(F.col(c), F.col(POSITION)).over(trailing(n, key, time))
        for c in cols
        for n in windows
    }


def lag_exprs(cols, lags, key=RUN_KEY, time=TIME, window=None) -> dict[str, Column]:
    w = window or run_window(key, time)
    return {f"{c}_lag_{k}": F.lag(c, k).over(w) for c in cols for k in lags}


def in_chunks(df, exprs: dict[str, Column], lookback: int, keep: list[str], chunk_rows=rolling.CHUNK_ROWS, key=RUN_KEY, time=TIME):
    """Columns over :func:`runs.in_chunk` windows that look back at most ``lookback`` frames.

    Each chunk of a run borrows that many frames before it, so a long run spreads over tasks.
    """
    return runs.own_rows(runs.chunked(df, lookback, chunk_rows, key=key, time=time).withColumns(exprs)).select(*keep, *exprs)


def _apply(df: DataFrame, exprs: dict[str, Column], keep: list[str] | None) -> DataFrame:
    if keep is None:
        return df.withColumns(exprs)
    return df.select(*keep, *[e.alias(name) for name, e in exprs.items()])


def rolling_mean(df, cols=SENSORS, windows=DEFAULT_WINDOWS, key=RUN_KEY, time=TIME, keep=None):
    return _apply(df, rolling_mean_exprs(cols, windows, key, time), keep)


def rolling_std(df, cols=SENSORS, windows=DEFAULT_WINDOWS, key=RUN_KEY, time=TIME, keep=None):
    return _apply(df, rolling_std_exprs(cols, windows, key, time), keep)


def rolling_extrema(df, cols=SENSORS, windows=DEFAULT_WINDOWS, key=RUN_KEY, time=TIME, keep=None):
    return _apply(df, rolling_extrema_exprs(cols, windows, key, time), keep)


def rolling_slope(df, cols=SENSORS, windows=DEFAULT_WINDOWS, key=RUN_KEY, time=TIME, keep=None):
    out = _apply(with_position(df, key, time), rolling_slope_exprs(cols, windows, key, time), keep)
    return out.drop(POSITION)


def lag_features(df, cols=SENSORS, lags=DEFAULT_LAGS, key=RUN_KEY, time=TIME, keep=None):
    return _apply(df, lag_exprs(cols, lags, key, time), keep)


def gradient_exprs(key=RUN_KEY, time=TIME, window=None) -> dict[str, Column]:
    """First differences (not divided by time) of stack temperature and tank pressure."""
    w = window or run_window(key, time)
    return {
        "temp_gradient": F.col("stack_temperature") - F.lag("stack_temperature", 1).over(w),
        "pressure_gradient": F.col("tank_pressure") - F.lag("tank_pressure", 1).over(w),
    }


def gradients(df, key=RUN_KEY, time=TIME, keep=None):
    return _apply(df, gradient_exprs(key, time), keep)


def time_since_start_expr(key=RUN_KEY, time=TIME) -> Column:
    return F.col(time) - F.min(time).over(whole_run(key))


def time_since_start(df, key=RUN_KEY, time=TIME, keep=None):
    """Time since the run's first frame (run start from a per-run aggregate)."""
    staged = runs.with_run_stats(df, {"_run_start": F.min(time)}, key)
    return _apply(staged, {"time_since_start": F.col(time) - F.col("_run_start")}, keep).drop("_run_start")


def efficiency_deviation_expr(n: int = 30, key=RUN_KEY, time=TIME, window=None) -> Column:
    return F.col("efficiency") - F.avg("efficiency").over(window or trailing(n, key, time))


def efficiency_deviation(df, n=30, key=RUN_KEY, time=TIME, keep=None):
    return _apply(df, {"efficiency_deviation": efficiency_deviation_expr(n, key, time)}, keep)


def drop_warmup(df: DataFrame, n: int = 60, key: str = RUN_KEY, time: str = TIME) -> DataFrame:
    """Drop the first ``n`` rows of each run (their trailing windows are incomplete).

    Positions come from bucketed running counts per run, not a whole-run window.
    """
    bucket = F.col(TIME_BUCKET_COL) if TIME_BUCKET_COL in df.columns else F.floor(F.col(time) / rolling.TIME_BUCKET)
    ranked = global_position(df, order_by=[time], bucket=bucket, partition_by=[key], name=POSITION)
    return ranked.filter(F.col(POSITION) > n).drop(POSITION)


def moving_average_alarm_expr(col: str = "tank_pressure", n: int = 30, k: float = 2.0, key=RUN_KEY, time=TIME) -> Column:
    """1 when a full window of ``n`` values has the row above mean + k * sample std."""
    w = trailing(n, key, time)
    full = F.count(col).over(w) == n
    # in a constant window rounding of the mean must not raise an alarm
    varies = F.min(col).over(w) < F.max(col).over(w)
    above = varies & (F.col(col) > F.avg(col).over(w) + F.lit(k) * F.stddev_samp(col).over(w))
    return F.when(full & F.coalesce(above, F.lit(False)), 1).otherwise(0)


def moving_average_alarm(
    df, col="tank_pressure", n=30, k=2.0, key=RUN_KEY, time=TIME, keep=None, name="alarm", chunk_rows=rolling.CHUNK_ROWS
):
    """The moving-average alarm per run chunk; each chunk borrows the ``n - 1``
    frames before it, so every window is whole while a long run spreads over tasks."""
    staged = runs.chunked(df, n - 1, chunk_rows, key=key, time=time)
    w = runs.in_chunk(key).rowsBetween(-(n - 1), 0)
    full = F.count(col).over(w) == n
    # in a constant window rounding of the mean must not raise an alarm
    varies = F.min(col).over(w) < F.max(col).over(w)
    above = varies & (F.col(col) > F.avg(col).over(w) + F.lit(k) * F.stddev_samp(col).over(w))
    alarm = F.when(full & F.coalesce(above, F.lit(False)), 1).otherwise(0)
    out = staged.withColumn(name, alarm)
    out = runs.own_rows(out)
    return out.select(*keep, name) if keep is not None else out


def tank_mass_balance(df: DataFrame, key: str = RUN_KEY, time: str = TIME, keep=None, chunk_rows: int = rolling.CHUNK_ROWS) -> DataFrame:
    """Expected tank pressure from cumulative measured current, and its residual.

    Moles start from the run's first tank reading; each step adds the captured
    share of the hydrogen that the current produced over the time since the
    previous frame (a NULL current adds nothing).
    """
    with_first = runs.with_run_stats(df, {"_first_bar": F.min_by("tank_pressure", time)}, key)
    staged = runs.chunked(with_first, 1, chunk_rows, key=key, time=time)
    dt = F.coalesce(F.col(time) - F.lag(time, 1).over(runs.in_chunk(key)), F.lit(0.0))
    step = phys.h2_moles_per_second(F.coalesce(F.col("stack_current"), F.lit(0.0))) * dt
    # The halo row only supplies the previous time; its own step belongs to the earlier chunk.
    staged = staged.withColumn("_h2_step", F.when(~F.col(runs.HALO), step).otherwise(F.lit(0.0)))
    carry = runs.chunk_carry(
        staged, {"_c_sum": F.sum("_h2_step")}, {"_carry": F.sum("_c_sum").over(runs.earlier_chunks(key))}, key
    )
    cumulative = F.sum("_h2_step").over(runs.running_in_chunk(key)) + F.coalesce(F.col("_carry"), F.lit(0.0))
    moles = phys.tank_moles_from_bar(F.col("_first_bar")) + F.lit(phys.TANK_CAPTURE) * cumulative
    expected = phys.tank_bar_from_moles(moles)
    out = staged.join(carry, on=[key, runs.CHUNK], how="inner").withColumn("expected_tank_bar", expected).withColumn(
        "tank_residual", F.col("tank_pressure") - F.col("expected_tank_bar")
    )
    out = runs.own_rows(out).drop("_h2_step", "_carry", "_first_bar")
    if keep is not None:
        return out.select(*keep, "expected_tank_bar", "tank_residual")
    return out


def feature_names(sensors: list[str] = SENSORS, windows=DEFAULT_WINDOWS, lags=DEFAULT_LAGS) -> list[str]:
    """Names of the derived features in model order (the keys of :func:`feature_exprs`)."""
    names = [f"{c}_{s}_{n}s" for c in sensors for n in windows for s in ("mean", "std", "min", "max", "slope")]
    names += ["cell_voltage_spread", "cell_voltage_std", "cell_voltage_skew", "cell_voltage_kurt"]
    names += [c.replace("_voltage", "_deviation") for c in CELLS]
    names += ["time_since_start", "time_sin", "time_cos"]
    names += ["h2_o2_ratio_deviation", "current_density", "voltage_efficiency", "flow_imbalance"]
    names += ["efficiency_deviation", "temp_gradient", "pressure_gradient", "power_factor"]
    names += [f"{c}_lag_{k}" for c in sensors for k in lags]
    return names


def feature_exprs(
    sensors: list[str] = SENSORS,
    windows=DEFAULT_WINDOWS,
    lags=DEFAULT_LAGS,
    key: str = RUN_KEY,
    time: str = TIME,
) -> dict[str, Column]:
    """All derived feature columns, in model order (272 with the defaults).

    Rolling statistics come first, then cell statistics, time, domain ratios
    and lags. Needs :data:`POSITION` and the staged cell mean.
    """
    exprs: dict[str, Column] = {}
    for c in sensors:
        for n in windows:
            w = trailing(n, key, time)
            exprs[f"{c}_mean_{n}s"] = F.avg(c).over(w)
            exprs[f"{c}_std_{n}s"] = F.stddev_samp(c).over(w)
            exprs[f"{c}_min_{n}s"] = F.min(c).over(w)
            exprs[f"{c}_max_{n}s"] = F.max(c).over(w)
            exprs[f"{c}_slope_{n}s"] = F.regr_slope(F.col(c), F.col(POSITION)).over(w)
    exprs.update(frame_ops.cell_spread_exprs(CELLS))
    exprs.update(frame_ops.cell_shape_exprs(CELLS))
    exprs.update(frame_ops.cell_deviation_exprs(CELLS))
    exprs["time_since_start"] = time_since_start_expr(key, time)
    exprs.update(frame_ops.cyclic_time_exprs(time))
    ratios = frame_ops.domain_ratio_exprs()
    for name in ("h2_o2_ratio_deviation", "current_density", "voltage_efficiency", "flow_imbalance"):
        exprs[name] = ratios[name]
    exprs["efficiency_deviation"] = efficiency_deviation_expr(30, key, time)
    exprs.update(gradient_exprs(key, time))
    exprs["power_factor"] = ratios["power_factor"]
    exprs.update(lag_exprs(sensors, lags, key, time))
    return exprs


def engineer_features(
    df: DataFrame,
    sensors: list[str] = SENSORS,
    windows=DEFAULT_WINDOWS,
    lags=DEFAULT_LAGS,
    warmup: int | None = None,
    key: str = RUN_KEY,
    time: str = TIME,
    chunk_rows: int = rolling.CHUNK_ROWS,
) -> DataFrame:
    """Frames plus every derived feature (272 with the defaults); each run's first
    ``max(windows)`` rows are dropped afterwards (``warmup``).

    The run-window features (rolling statistics, lags, gradients, efficiency
    deviation) come from the chunked kernels of :mod:`stackwise.operators.rolling`;
    row-level features are column expressions on the result. The column set and
    order equal :func:`engineer_features_windowed`.
    """
    warm = max(windows) if warmup is None else warmup
    base_cols = [c for c in df.columns if c != TIME_BUCKET_COL]
    # The run's start is joined to the frames, since their features are many times as wide.
    rolled = rolling.run_window_features(
        runs.with_run_stats(df, {"_run_start": F.min(time)}, key), sensors, windows, rolling.STATS, lags,
        ("gradients", "efficiency_deviation"), chunk_rows, key, time, passthrough=[*base_cols, "_run_start"],
    )
    staged = frame_ops.with_cell_mean(rolled)
    names = feature_names(sensors, windows, lags)
    row_level = {
        **frame_ops.cell_spread_exprs(CELLS),
        **frame_ops.cell_shape_exprs(CELLS),
        **frame_ops.cell_deviation_exprs(CELLS),
        **frame_ops.cyclic_time_exprs(time),
        **frame_ops.domain_ratio_exprs(),
        "time_since_start": F.col(time) - F.col("_run_start"),
    }
    cols = [row_level[n].alias(n) if n in row_level else F.col(n) for n in names]
    out = staged.filter(F.col("_pos") > warm) if warm > 0 else staged
    return out.select(*base_cols, *cols)


def engineer_features_windowed(
    df: DataFrame,
    sensors: list[str] = SENSORS,
    windows=DEFAULT_WINDOWS,
    lags=DEFAULT_LAGS,
    warmup: int | None = None,
    key: str = RUN_KEY,
    time: str = TIME,
) -> DataFrame:
    """The same features as :func:`engineer_features` with Spark window functions
    only: one select over one window spec (one exchange by run, one sort). It is
    the plain statement of the features, kept as the check for the chunked
    kernels; its bounded frames re-aggregate every row, so it is the slower form.
    """
    warm = max(windows) if warmup is None else warmup
    staged = frame_ops.with_cell_mean(with_position(df, key, time))
    exprs = feature_exprs(sensors, windows, lags, key, time)
    out = staged.select("*", *[e.alias(n) for n, e in exprs.items()])
    if warm > 0:
        out = out.filter(F.col(POSITION) > warm)
    return out.drop(POSITION, frame_ops.CELL_MEAN, TIME_BUCKET_COL)

