"""How far the values of measures have moved from those of an earlier time.

Values are counted first; all figures come from the distinct values and their
counts. Running counts over ranges of values give the exact Kolmogorov-Smirnov
distance without a task that orders a whole measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwise.operators.prefix import running_sums

#: Ranges of about equal numbers of distinct values that a measure is cut into.
VALUE_RANGES = 200


def value_counts(rows: DataFrame, measures: list[str], flag: str = "is_new") -> DataFrame:
    """Recorded and live rows (``flag`` is true) that hold each value of each measure; NULL is not a value."""
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    long = rows.select(flag, pairs.alias("_p")).select(flag, "_p.*").filter("value IS NOT NULL")
    # -0.0 and 0.0 are one value
    return long.groupBy("measure", (F.col("value") + 0.0).alias("value")).agg(F.count_if(~F.col(flag)).alias("recorded"), F.count_if(flag).alias("live"))


def edges_below(edges: Column, value: Column) -> Column:
    """Number of ``edges`` (ascending, at most ``VALUE_RANGES``) up to ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(VALUE_RANGES.bit_length()))])
    # past the last edge there is NULL, which is not below the value
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(F.get(edges, found + step - 1) <= value, found + step).otherwise(found))


def compared(counts: DataFrame) -> DataFrame:
    """Numbers and means of both sides, ``shift`` in recorded standard deviations, and ``ks``, per measure.

    ``counts`` is a saved :func:`value_counts`. Measures without any value have no row.
    """
    total = {side: F.sum(side) for side in ("recorded", "live")}
    mean = {side: F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)) for side in total}
    held = F.when(F.col("recorded") > 0, F.col("value"))
    quantiles = F.array(*[F.lit(i / VALUE_RANGES) for i in range(1, VALUE_RANGES)])
    facts = F.broadcast(
        counts.groupBy("measure").agg(
            *[n.alias(f"n_{side}") for side, n in total.items()], *[m.alias(f"mean_{side}") for side, m in mean.items()],
            (F.min(held) == F.max(held)).alias("_constant"), F.percentile_approx("value", quantiles).alias("_edges"),
        )
    )
    known = counts.join(facts, "measure").withColumn("_range", edges_below(F.col("_edges"), F.col("value"))).drop("_edges")
    sums = running_sums(known, {"_r": F.col("recorded"), "_l": F.col("live")}, ["value"], "_range", ["measure"])
    apart = F.abs(F.try_divide("_r", "n_recorded") - F.try_divide("_l", "n_live"))
    group = ["measure", "n_recorded", "n_live", "mean_recorded", "mean_live", "_constant"]
    squares = F.sum(F.col("recorded") * F.pow(F.col("value") - F.col("mean_recorded"), 2))
    out = sums.groupBy(*group).agg(F.max(apart).alias("ks"), squares.alias("_squares"))
    deviation = F.sqrt(F.try_divide("_squares", "n_recorded"))
    scale = F.when(F.col("_constant") | (deviation == 0), 1.0).otherwise(deviation)
    return out.withColumn("shift", (F.col("mean_live") - F.col("mean_recorded")) / scale)
