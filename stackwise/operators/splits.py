"""Train/test splits that do not depend on partitioning.

Positions in (run, time) order come from bucketed running counts with the run
as bucket, so no window ever holds the whole table. Random splits hash the
row key with a seed instead of calling ``rand``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackwise.functions.hashing import hash_uniform
from stackwise.operators.prefix import global_position
from stackwise.schemas import RUN_KEY, TIME

#: Hash ranges of a random split. Only those that hold rows cost anything, so there may be many.
RANDOM_BUCKETS = 1 << 20


def with_run_order_position(df: DataFrame, key: str = RUN_KEY, time: str = TIME) -> DataFrame:
    """Add ``position`` (1-based, in (key, time) order) and ``position_total`` (n)."""
    return global_position(df, order_by=[key, time], bucket=key, with_totals=True, many_buckets=True)


def ordered_split(df: DataFrame, fraction: float = 0.8, key: str = RUN_KEY, time: str = TIME) -> DataFrame:
    """The first floor(fraction * n) rows in (key, time) order train, the rest test."""
    ranked = with_run_order_position(df, key, time)
    cut = F.floor(F.col("position_total") * fraction)
    return ranked.withColumn("split", F.when(F.col("position") <= cut, "train").otherwise("test")).drop(
        "position", "position_total"
    )


def stratified_split(
    df: DataFrame,
    label: str = "y",
    fractions=(0.7, 0.15, 0.15),
    names=("train", "validation", "test"),
    seed: int = 42,
    key: str = RUN_KEY,
    time: str = TIME,
) -> DataFrame:
    """Seeded split within each label class; each part's count is within one row of its share.

    Rows of a class are ordered by a hash draw of (seed, key, time); the first
    floor(f1 n) go to the first part, the next up to floor((f1 + f2) n) to the
    second, and so on.
    """
    u = hash_uniform(seed, [key, time], "stratified_split")
    staged = df.withColumn("_u", u)
    ranked = global_position(
        staged,
        order_by=["_u", key, time],
        bucket=F.floor(F.col("_u") * RANDOM_BUCKETS),
        partition_by=[label],
        name="_pos",
        with_totals=True,
    )
    bounds = []
    acc = 0.0
    for f in fractions:
        acc += f
        bounds.append(acc)
    split = None
    for bound, name in zip(bounds[:-1], names[:-1]):
        cond = F.col("_pos") <= F.floor(F.col("_pos_total") * bound)
        split = F.when(cond, name) if split is None else split.when(cond, name)
    split = split.otherwise(names[-1])
    return ranked.withColumn("split", split).drop("_u", "_pos", "_pos_total")


def expanding_folds(df: DataFrame, k: int = 3, key: str = RUN_KEY, time: str = TIME) -> DataFrame:
    """Expanding-window folds: with m = n div (k + 1), fold i tests positions
    n - (k + 1 - i) m + 1 .. n - (k - i) m and trains on everything before."""
    ranked = with_run_order_position(df, key, time)
    m = F.floor(F.col("position_total") / (k + 1))
    exploded = ranked.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    test_start = F.col("position_total") - (k + 1 - F.col("fold")) * m
    test_end = F.col("position_total") - (k - F.col("fold")) * m
    role = F.when(F.col("position") <= test_start, "train").when(F.col("position") <= test_end, "test")
    return (
        exploded.withColumn("role", role)
        .filter(F.col("role").isNotNull())
        .withColumn("fold", F.col("fold").cast("int"))
        .drop("position", "position_total")
    )


def group_holdout(df: DataFrame, col: str = "fault_type", fraction: float = 0.7, key: str = RUN_KEY, time: str = TIME) -> DataFrame:
    """Distinct groups ordered by first appearance in (key, time) order; the first
    floor(fraction * g) train and the rest are held out as unseen test groups."""
    firsts = df.groupBy(col).agg(F.min(F.struct(F.col(key), F.col(time))).alias("_first"))
    # One row per distinct group, so this window is over a small table.
    order = Window.orderBy(F.col("_first"))
    ranked = firsts.select(
        col,
        F.col("_first")[key].alias(f"first_{key}"),
        F.col("_first")[time].alias(f"first_{time}"),
        F.row_number().over(order).cast("int").alias("order"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_g"),
    )
    return ranked.withColumn(
        "split", F.when(F.col("order") <= F.floor(F.col("_g") * fraction), "train").otherwise("test")
    ).drop("_g")
