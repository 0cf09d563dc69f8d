"""Model-input preparation: scaling, class weights, noise and masking.

Fitted statistics (means, standard deviations, class counts) are one small
aggregate row; they come back to the driver and are applied as literals, so
the rows themselves never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackwise.functions.hashing import hash_normal, hash_uniform
from stackwise.schemas import RUN_KEY, TIME


def column_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population std of each column over its non-NULL values."""
    row = df.agg(
        *[F.avg(c).alias(f"{c}__mean") for c in cols], *[F.stddev_pop(c).alias(f"{c}__std") for c in cols]
    ).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__std"]) for c in cols}


def scale_exprs(stats: dict[str, tuple[float | None, float | None]], suffix: str = "") -> dict[str, Column]:
    """(x - mean) / std with a zero or missing std counted as 1."""
    out = {}
    for c, (mean, std) in stats.items():
        scale = std if std not in (None, 0.0) else 1.0
        centre = mean if mean is not None else 0.0
        out[f"{c}{suffix}"] = (F.col(c) - F.lit(centre)) / F.lit(scale)
    return out


def standardize(train: DataFrame, df: DataFrame, cols: list[str], suffix: str = "_z") -> DataFrame:
    """Scale ``cols`` of ``df`` with the mean and population std of ``train``."""
    return df.withColumns(scale_exprs(column_stats(train, cols), suffix))


def class_weights(train: DataFrame, label: str = "y") -> DataFrame:
    """Boosting weight (neg / pos for positives, 1 for negatives) and balanced
    weight n / (2 * class count) for each class present."""
    counts = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    # Two rows at most: the window is over the class table, not over rows.
    whole = Window.partitionBy()
    neg = F.sum(F.when(F.col("label") == 0, F.col("n_rows"))).over(whole)
    pos = F.sum(F.when(F.col("label") == 1, F.col("n_rows"))).over(whole)
    n = F.sum("n_rows").over(whole)
    boosting = F.when(F.col("label") == 1, F.try_divide(neg.cast("double"), pos)).otherwise(F.lit(1.0))
    balanced = n.cast("double") / (2 * F.col("n_rows"))
    return counts.select("label", "n_rows", boosting.alias("weight_boosting"), balanced.alias("weight_balanced"))


def sample_stds(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    row = df.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def add_noise(
    df: DataFrame,
    cols: list[str],
    level: float = 0.2,
    seed: int = 42,
    stds: dict[str, float | None] | None = None,
    keys: list[str] = (RUN_KEY, TIME),
    mode: str = "additive",
) -> DataFrame:
    """Seeded Gaussian noise per cell, repeatable whatever the partitioning.

    additive: x + e * level * sample_std(x); multiplicative: x * (1 + e * level).
    NULL stays NULL.
    """
    keys = list(keys)
    if mode == "multiplicative":
        return df.withColumns({c: F.col(c) * (1 + hash_normal(seed, keys, c) * level) for c in cols})
    sd = stds if stds is not None else sample_stds(df, cols)
    return df.withColumns(
        {c: F.col(c) + hash_normal(seed, keys, c) * F.lit(level * (sd.get(c) or 0.0)) for c in cols}
    )


def mask_exprs(cols: list[str], rate: float, seed: int, keys: list[str]) -> dict[str, Column]:
    return {c: F.when(hash_uniform(seed, keys, f"mask:{c}") >= rate, F.col(c)) for c in cols}


def mask_and_impute(
    df: DataFrame, cols: list[str], rate: float = 0.3, seed: int = 42, keys: list[str] = (RUN_KEY, TIME)
) -> DataFrame:
    """Blank each cell with probability ``rate`` (seeded), then fill every NULL
    with the mean of what remains in its column."""
    masked = df.withColumns(mask_exprs(cols, rate, seed, list(keys)))
    row = masked.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return masked.withColumns({c: F.coalesce(F.col(c), F.lit(row[c])) for c in cols})
