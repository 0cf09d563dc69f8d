"""Steps that several operators share: saved tables, merged partial results, joins with hot keys."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwise.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back: it is computed once and outlives executors."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Saved tables of one run that go again once the tables built from them are written.

    Only folders that this object made are removed.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Like :func:`saved`; ``name`` must be new or dropped."""
        if name in self._made:
            raise ValueError(f"{name} is saved already")
        path = work_path(self._spark, name)
        df.write.parquet(path)
        self._made[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that nothing reads any more."""
        for name in names:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def merged(parts: DataFrame, merge: Callable[[bytes, bytes], bytes], fan_in: int = 32) -> bytes | None:
    """Merge the one binary value of each task in a tree of tasks.

    The values must keep their size when merged, so no task and not the driver
    holds more than two of them, however many tasks there are.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (value.as_py() for batch in batches for value in batch.column(0))
        result = functools.reduce(merge, values, None)
        if result is not None:
            yield pa.RecordBatch.from_arrays([pa.array([result], pa.binary())], ["part"])

    def step(left: bytes | None, right: bytes) -> bytes:
        return right if left is None else plain(left, right)

    plain, merge = merge, step
    tasks = parts.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // fan_in)
        parts = parts.repartition(tasks).mapInArrow(fold, "part binary")
    row = parts.first()
    return None if row is None else bytes(row[0])


def join_facts(rows: DataFrame, facts: DataFrame, key: str, count: str, hot_share: float = 0.001) -> DataFrame:
    """Inner join of many rows with one fact row per key, where one key may hold a large part of the rows.

    ``count`` is the facts' column with the number of rows of each key. Keys
    that hold at least ``hot_share`` of the rows number at most 1 / hot_share,
    so their facts are broadcast and their rows stay where they are; all other
    keys meet in a shuffle. Read ``facts`` from a saved table: it is used twice.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    columns = [c for c in facts.columns if c != key]
    is_hot = F.col(count) >= max(1.0, total * hot_share)
    hot = facts.filter(is_hot).select(F.col(key).alias("_hot_key"), F.struct(*columns).alias("_hot"))
    rest = facts.filter(~is_hot).select(F.xxhash64(key).alias("_rest_hash"), F.col(key).alias("_rest_key"), F.struct(*columns).alias("_rest"))
    joined = (
        rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
        # by a hash, since keys may be of any type; rows already answered are spread over all tasks and meet nothing there
        .withColumn("_meet", F.when(F.col("_hot").isNull(), F.xxhash64(key)).otherwise(F.xxhash64(*rows.columns)))
        .join(rest, (F.col("_meet") == F.col("_rest_hash")) & (F.col(key) == F.col("_rest_key")), "left")
        .withColumn("_fact", F.coalesce("_hot", "_rest"))
        .filter(F.col("_fact").isNotNull())
    )
    return joined.select(*rows.columns, *(F.col(f"_fact.{c}").alias(c) for c in columns))
