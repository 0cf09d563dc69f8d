"""Running totals and global row positions without a single-task window.

A window with no ``partitionBy`` moves every row into one task. Here the rows
are first cut into buckets (a run, a score range, a hash range): one small
aggregate per bucket, a running total over that small table, a join of the
offsets back, and a window inside each bucket. The work grows with the data
but no task holds more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Ranges that buckets are summed in when their number grows with the data.
RANGES = 1000


def _offsets(totals: DataFrame, parts: list[str], order: str, names: list[str], with_totals: bool) -> DataFrame:
    """Per bucket, the sums ``_o_<name>`` of ``_t_<name>`` over the buckets before it."""
    before = Window.partitionBy(*parts).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parts)
    return totals.select(
        *parts,
        order,
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in names],
        *([F.sum(f"_t_{name}").over(whole).alias(f"{name}_total") for name in names] if with_totals else []),
    )


def _offsets_by_range(totals: DataFrame, buckets: DataFrame, names: list[str], with_totals: bool) -> DataFrame:
    """:func:`_offsets` over all buckets, with no task that holds them all.

    The buckets with the smallest hashes, a fair draw of at most ``RANGES``, are
    the edges of ranges. Only the table of range sums is ordered in one task.
    """
    drawn = buckets.filter("_bucket IS NOT NULL").distinct().orderBy(F.xxhash64("_bucket"), "_bucket").limit(RANGES)
    edges = F.lit([row[0] for row in drawn.collect()] or None).cast(T.ArrayType(buckets.schema["_bucket"].dataType))
    ranged = totals.withColumn("_range", F.size(F.filter(edges, lambda edge: edge <= F.col("_bucket"))))
    sums = ranged.groupBy("_range").agg(*[F.sum(f"_t_{name}").alias(f"_t_{name}") for name in names])
    carried = _offsets(sums, [], "_range", names, with_totals).withColumnsRenamed({f"_o_{name}": f"_c_{name}" for name in names})
    inside = ranged.select("_range", "_bucket", *[f"_t_{name}" for name in names])
    offsets = _offsets(inside, ["_range"], "_bucket", names, False).join(F.broadcast(carried), "_range")
    return offsets.select(
        "_bucket",
        *[(F.col(f"_o_{name}") + F.col(f"_c_{name}")).alias(f"_o_{name}") for name in names],
        *([f"{name}_total" for name in names] if with_totals else []),
    )


def running_sums(
    df: DataFrame,
    values: dict[str, Column],
    order_by: list[str],
    bucket: Column | str,
    partition_by: list[str] | None = None,
    inclusive: bool = True,
    with_totals: bool = False,
    many_buckets: bool = False,
) -> DataFrame:
    """Add a running sum for each entry of ``values`` over ``order_by``.

    ``bucket`` must be monotone in ``order_by`` (every row of a lower bucket
    sorts before every row of a higher one), for example the first column of
    ``order_by`` or a floor of it. ``partition_by`` restarts the sums.
    ``inclusive`` includes the current row. ``with_totals`` also adds
    ``<name>_total``, the sum over the whole partition. Set ``many_buckets``
    where the buckets of an unpartitioned sum grow in number with the data:
    they are then summed in ranges as well.
    """
    parts = list(partition_by or [])
    staged = df.withColumn("_bucket", F.col(bucket) if isinstance(bucket, str) else bucket)
    staged = staged.withColumns({f"_v_{name}": expr for name, expr in values.items()})
    totals = staged.groupBy(*parts, "_bucket").agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values]
    )
    if many_buckets and not parts:
        offsets = _offsets_by_range(totals, staged.select("_bucket"), list(values), with_totals)
    else:
        offsets = _offsets(totals, parts, "_bucket", list(values), with_totals)
    joined = staged.join(offsets, on=[*parts, "_bucket"], how="inner")
    end = 0 if inclusive else -1
    inside = Window.partitionBy(*parts, "_bucket").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, end)
    out = joined.withColumns(
        {name: F.coalesce(F.sum(f"_v_{name}").over(inside), F.lit(0)) + F.col(f"_o_{name}") for name in values}
    )
    return out.drop("_bucket", *[f"_v_{n}" for n in values], *[f"_o_{n}" for n in values])


def global_position(
    df: DataFrame,
    order_by: list[str],
    bucket: Column | str,
    partition_by: list[str] | None = None,
    name: str = "position",
    with_totals: bool = False,
    many_buckets: bool = False,
) -> DataFrame:
    """1-based position of each row in ``order_by`` order (within ``partition_by``).

    ``order_by`` must be unique; ``with_totals`` adds ``<name>_total``, the row count.
    """
    return running_sums(df, {name: F.lit(1)}, order_by, bucket, partition_by, with_totals=with_totals, many_buckets=many_buckets)
