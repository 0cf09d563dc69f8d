"""Readers for the Parquet tables of a data folder and the frame clean-up they need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwise.schemas import FRAME_COLUMNS, RUN_KEY, RUN_TIME_BUCKET_SECONDS, TIME, TIME_BUCKET_COL


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in the double columns (all of them by default).

    Spark orders NaN above every number, so a NaN would break a threshold rule;
    NULL makes every rule treat the value as missing instead.
    """
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = [c for c in (columns or list(doubles)) if c in doubles]
    if not targets:
        return df
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in targets})


def clean_frames(frames: DataFrame, key: str = RUN_KEY, time: str = TIME, by_key: bool = False) -> DataFrame:
    """Count repeated frames once and read NaN as NULL; rows of one run and time are copies.

    With ``by_key`` the table is hash-partitioned by run and hour of run time
    (column ``_time_bucket``): the deduplication and the run-position scans of
    :mod:`stackwise.operators.runs` then share that one shuffle, while no
    partition holds more than an hour of one run.
    """
    df = nan_to_null(frames)
    if by_key:
        df = df.withColumn(TIME_BUCKET_COL, F.floor(F.col(time) / RUN_TIME_BUCKET_SECONDS)).repartition(key, TIME_BUCKET_COL)
    # Copies agree in every column. Grouping by the key and the text columns keeps
    # this a hash aggregate, and measures that a job doesn't use are never read.
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    keys = [c for c in df.columns if c in (key, time, TIME_BUCKET_COL, *texts)]
    measures = [F.max(c).alias(c) for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*measures).select(*df.columns) if measures else df.distinct()


def frames(spark: SparkSession, data_dir: str, by_run: bool = True) -> DataFrame:
    """Clean run frames of ``stack_frames`` (see :func:`clean_frames`), by default
    partitioned by run and hour with the ``_time_bucket`` column kept."""
    raw = read_table(spark, data_dir, "stack_frames").select(*FRAME_COLUMNS)
    return clean_frames(raw, by_key=by_run)


def broker_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A broker log table (received_at, topic, payload) with ``received_at`` as a
    session-time-zone timestamp, which event-time operators and watermarks need."""
    df = read_table(spark, data_dir, name)
    return df.withColumn("received_at", F.col("received_at").cast("timestamp"))


def frame_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """External model scores, one row per (run_id, timestamp, model); NaN read as NULL."""
    return nan_to_null(read_table(spark, data_dir, "frame_scores"))


def run_window_order(key: str = RUN_KEY, time: str = TIME) -> list[Column]:
    return [F.col(key), F.col(time)]
