"""Jobs over the run-frame table: derived measures, window features, labels and data checks.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing runs until the caller acts on it (except where a job must
write or assert, which is said in its docstring).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwise.operators import frames as fo
from stackwise.operators import labels as lo
from stackwise.operators import metrics as mo
from stackwise.operators import rolling, runs
from stackwise.operators import windows as wo
from stackwise.schemas import FRAME_COLUMNS, LABELLED_SCHEMA, MEASURES, SENSORS
from stackwise.sources import files
from stackwise.sources.tables import frames, read_table
from stackwise.session import work_path

KEY = ["run_id", "timestamp"]
LABELLED_COLUMNS = [f.name for f in LABELLED_SCHEMA.fields]


def labelled_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-trip frames of tripping runs with time to trip and will-fail flags."""
    return lo.build_training_labels(frames(spark, data_dir)).select(*LABELLED_COLUMNS)


def build_training_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label frames, check that no time to failure is zero or negative, and write
    the labelled table as Parquet and as CSV with a header under ``out_dir``
    (a new folder below the checkpoint folder by default). Returns the table
    read back from the Parquet copy, which also cuts the lineage."""
    labelled = labelled_frames(spark, data_dir)
    target = out_dir or work_path(spark, "training_labels")
    files.write_frames(labelled, f"{target}/parquet", "parquet")
    stored = spark.read.parquet(f"{target}/parquet")
    bad = stored.filter(F.col("time_to_failure") <= 0).count()
    if bad:
        raise ValueError(f"{bad} labelled frames have a time to failure that is not positive")
    files.write_frames(stored, f"{target}/csv", "csv")
    return stored


def keep_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lo.keep_failed_runs(frames(spark, data_dir)).select(*FRAME_COLUMNS)


def detect_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return lo.detect_trips(frames(spark, data_dir)).select(*KEY, "tripped", "trip_reason")


def label_time_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    return lo.label_time_to_failure(frames(spark, data_dir)).select(
        *KEY, "trip_time", "time_to_failure"
    )


def label_heuristic_ttf(spark: SparkSession, data_dir: str) -> DataFrame:
    return lo.label_heuristic_ttf(frames(spark, data_dir)).select(*KEY, "time_to_failure")


def fault_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    return lo.fault_onset(lo.label_time_to_failure(frames(spark, data_dir)))


def process_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.process_metrics(frames(spark, data_dir)).select(
        *KEY, "h2_o2_ratio", "power", "efficiency", "efficiency_fraction"
    )


def cell_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = fo.with_cell_mean(frames(spark, data_dir))
    return staged.select(*KEY, *[e.alias(n) for n, e in fo.cell_spread_exprs().items()])


def cell_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = fo.with_cell_mean(frames(spark, data_dir))
    return staged.select(*KEY, *[e.alias(n) for n, e in fo.cell_shape_exprs().items()])


def cell_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = fo.with_cell_mean(frames(spark, data_dir))
    return staged.select(*KEY, *[e.alias(n) for n, e in fo.cell_deviation_exprs().items()])


def cyclic_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames(spark, data_dir).select(*KEY, *[e.alias(n) for n, e in fo.cyclic_time_exprs().items()])


def domain_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames(spark, data_dir).select(*KEY, *[e.alias(n) for n, e in fo.domain_ratio_exprs().items()])


def rule_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames(spark, data_dir).select(*KEY, fo.rule_alarm_expr().alias("rule_alarm"))


def physics_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["voltage_residual", "h2_residual", "o2_residual", "water_residual", "current_residual"]
    return fo.physics_residuals(frames(spark, data_dir)).select(*KEY, *cols)


def rolling_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope on row position of the 14 sensors over the last 10, 30 and 60 rows."""
    out = rolling.run_window_features(frames(spark, data_dir), SENSORS, wo.DEFAULT_WINDOWS, ("slope",))
    return out.drop("_pos")


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean, sample std, min and max of the 14 sensors over 10, 30 and 60 rows."""
    out = rolling.run_window_features(frames(spark, data_dir), SENSORS, wo.DEFAULT_WINDOWS, ("mean", "std", "min", "max"))
    return out.drop("_pos")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's value 1, 5 and 10 rows earlier in its run."""
    lags = wo.lag_exprs(SENSORS, wo.DEFAULT_LAGS, window=runs.in_chunk())
    return wo.in_chunks(frames(spark, data_dir), lags, max(wo.DEFAULT_LAGS), KEY)


def gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """First differences of stack temperature and tank pressure."""
    return wo.in_chunks(frames(spark, data_dir), wo.gradient_exprs(window=runs.in_chunk()), 1, KEY)


def time_since_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return wo.time_since_start(frames(spark, data_dir), keep=KEY)


def efficiency_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency minus its trailing 30-row mean."""
    deviation = wo.efficiency_deviation_expr(window=runs.in_chunk().rowsBetween(-29, 0))
    return wo.in_chunks(frames(spark, data_dir), {"efficiency_deviation": deviation}, 29, KEY)


def drop_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    return wo.drop_warmup(frames(spark, data_dir), 60).select(*FRAME_COLUMNS)


def moving_average_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    return wo.moving_average_alarm(frames(spark, data_dir), keep=KEY)


def tank_mass_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return wo.tank_mass_balance(frames(spark, data_dir), keep=KEY)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames plus the 272 derived features, each run's 60-row warm-up dropped."""
    return wo.engineer_features(frames(spark, data_dir))


def fault_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.value_distribution(frames(spark, data_dir), "fault_type")


def ttf_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.ttf_profile(lo.label_time_to_failure(frames(spark, data_dir)))


def approx_ttf_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.approx_ttf_quantiles(lo.label_time_to_failure(frames(spark, data_dir)))


def ttf_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.ttf_integrity(lo.label_heuristic_ttf(frames(spark, data_dir)))


def run_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.run_yield(read_table(spark, data_dir, "stack_frames"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.class_balance(labelled_frames(spark, data_dir)).select(
        "fault_type", "n_rows", "positive_rate", "verdict"
    )


def label_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.label_leakage(labelled_frames(spark, data_dir), MEASURES)


def quantile_threshold(df: DataFrame, col: str, q: float, exact: bool = True, accuracy: int = 10000) -> float | None:
    """The global q-quantile of a column (exact with linear interpolation, or from a sketch)."""
    if exact:
        return mo.exact_quantile(df, col, q)
    return df.agg(F.percentile_approx(col, q, accuracy).alias("q")).first()["q"]


def quantile_alarm_rows(df: DataFrame, col: str = "tank_pressure", q: float = 0.75, exact: bool = True) -> DataFrame:
    threshold = quantile_threshold(df, col, q, exact)
    t = F.lit(threshold).cast("double")
    return df.withColumns(
        {"threshold": t, "alarm": F.when(F.col(col) > t, 1).otherwise(0)}
    )


def quantile_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantile_alarm_rows(frames(spark, data_dir)).select(*KEY, "threshold", "alarm")


def approx_quantile_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantile_alarm_rows(frames(spark, data_dir), exact=False).select(*KEY, "threshold", "alarm")


def frames_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled table as CSV with a header and read it back with its declared schema."""
    target = out_dir or work_path(spark, "frames_csv")
    files.write_frames(labelled_frames(spark, data_dir), target, "csv")
    return files.read_frames_csv(spark, target, LABELLED_SCHEMA)


def order_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """All frames by run and time, repeats included; a long run is sorted by many tasks."""
    return fo.order_frames(read_table(spark, data_dir, "stack_frames"))


def calibrate_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's own electrical constants, to replace the assumed ones."""
    return fo.calibrate_devices(frames(spark, data_dir, by_run=False))
