"""Mix sources to target shares by weighted sampling without replacement.

Each document gets an exponential random key divided by its quality weight
(Efraimidis and Spirakis): taking documents in order of their keys draws them
with chances in proportion to the weights. A source whose target is over its
size is taken whole as often as it fits; keys decide about the rest. Whether a
document is taken depends only on the key at which its source's budget is
spent. That key is found by narrowing: sums over 1,024 ranges of keys show the
range it lies in, which is cut into 1,024 ranges again until few documents are
left in it. No task ever sorts a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackwise.llm.shared import join_facts, saved

SPACE_SEPARATED = r"[^\x20\x09-\x0D]+"
RANGES = 1024


def n_words(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACE_SEPARATED)), F.lit(0)).cast("long")


def word_length_quality(text: Column, size: Column) -> Column:
    """A weight from 0.5 to 1: lower for texts whose words are unusually short or long."""
    per_word = F.length(text) / F.greatest(size, F.lit(1))
    return F.coalesce(0.5 + 0.5 * F.least(per_word / 6.5, F.try_divide(F.lit(6.5), per_word)), F.lit(0.5))


def source_targets(sizes: DataFrame, total_ratio: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets share ``total_ratio`` times all sizes by weight. None exceeds
    ``max_repeats`` times its source; the excess goes to the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    limit = max_repeats * F.col("source_size")
    # sources reach their limit in this order, as the share of one unit of weight rises
    rising = everything.orderBy(limit / F.col("weight"), "source_key")
    before = F.coalesce(F.sum(limit).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    budget = total_ratio * F.sum("source_size").over(everything)
    full = sizes.withColumn("_budget", budget).withColumn("_full", (F.col("_budget") - before) / weight_left * F.col("weight") >= limit)
    spent = F.sum(F.when(F.col("_full"), limit).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("weight"))).over(everything)
    share = (F.col("_budget") - spent) / F.nullif(open_weight, F.lit(0.0)) * F.col("weight")
    return full.withColumn("target", F.when(F.col("_full"), limit).otherwise(share)).drop("_budget", "_full")


def _cuts(keyed: DataFrame, budgets: DataFrame, few: int) -> DataFrame:
    """For each source the key from which on its documents are left out."""
    state = budgets.select("source_key", "n_docs", "rest", F.lit(0.0).alias("low"), F.lit(1.0).alias("width"), F.lit(0.0).alias("spent"))
    state = saved(state, "mix-ranges")
    while (state.agg(F.max(F.when(F.col("width") > 1e-15, F.col("n_docs")))).first()[0] or 0) > few:
        inside = join_facts(keyed, state, "source_key", "n_docs").filter("key >= low AND key < low + width")
        part = F.least(F.floor((F.col("key") - F.col("low")) / F.col("width") * RANGES), F.lit(RANGES - 1))
        sums = inside.groupBy("source_key", "rest", "low", "width", "spent", part.alias("part")).agg(F.sum("size").alias("size"), F.count("*").alias("n_docs"))
        in_order = Window.partitionBy("source_key").orderBy("part")
        reached = sums.withColumn("after", F.col("spent") + F.sum("size").over(in_order))
        # the range where the budget ends, or the last one
        crossing = F.row_number().over(Window.partitionBy("source_key").orderBy(F.when(F.col("after") >= F.col("rest"), F.col("part")).otherwise(RANGES + RANGES - F.col("part"))))
        state = saved(
            reached.withColumn("_n", crossing).filter("_n = 1").select(
                "source_key", "n_docs", "rest", (F.col("low") + F.col("part") * F.col("width") / RANGES).alias("low"),
                (F.col("width") / RANGES).alias("width"), (F.col("after") - F.col("size")).cast("double").alias("spent"),
            ),
            "mix-ranges",
        )
    inside = join_facts(keyed, state, "source_key", "n_docs").filter("key >= low AND key < low + width")
    running = F.col("spent") + F.sum("size").over(Window.partitionBy("source_key").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    # the last document counts if that brings the sum nearer to the budget
    over = inside.withColumn("_over", running - F.col("size") / 2 > F.col("rest"))
    first_over = over.groupBy("source_key").agg(F.min(F.when(F.col("_over"), F.col("key"))).alias("first_over"))
    return state.join(first_over, "source_key", "left").select("source_key", F.coalesce("first_over", F.col("low") + F.col("width")).alias("cut"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    total_ratio: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 17,
    few: int = 10_000,
) -> DataFrame:
    """Decide how many words of each document a mix takes.

    ``weights`` has one row per source with its ``weight`` (a null source is one
    of its own). All sources together give ``total_ratio`` times their words.
    Returns all columns of ``docs`` with ``size`` (its words), ``source_size``,
    ``target`` (both of its source) and ``taken``: 0, or the size times the number of
    copies. Input columns of these names are replaced. A null text has no words.
    The draw depends on ``seed`` and the ids alone, so reruns agree, and rows that
    share an id are taken or left together. Sources without a weight are left out
    of the mix and of the result.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    # columns go by their place meanwhile, so that theirs and this function's never clash
    names = docs.columns
    docs = docs.toDF(*(f"_in{i}" for i in range(len(names))))
    weights = weights.select(F.col(source_col).alias("source"), "weight")
    id_col, text_col, source_col = (f"_in{names.index(name)}" for name in (id_col, text_col, source_col))
    by_source = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("none"))
    size = n_words(F.col(text_col))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / F.lit(2.0**53)
    # exponential key, mapped onto 0..1 in the same order
    key = 1 - F.exp(F.log(uniform) / word_length_quality(F.col(text_col), F.col("size")))
    sized = docs.withColumn("source_key", by_source).withColumn("size", size).withColumn("key", key)
    keyed = saved(sized.select("source_key", "size", "key"), "mix-keys")
    totals = keyed.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    weighted = weights.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("none")).alias("source_key"), F.col("weight").cast("double").alias("weight"))
    targets = source_targets(totals.join(weighted, "source_key"), total_ratio, max_repeats)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    budgets = saved(targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-budgets")
    plan = saved(budgets.join(_cuts(keyed, budgets, few), "source_key").select("source_key", "n_docs", "source_size", "target", "epochs", "rest", "cut"), "mix-plan")
    copies = F.col("epochs") + F.when((F.col("rest") > 0) & (F.col("key") < F.col("cut")), 1).otherwise(0)
    mixed = join_facts(sized, plan, "source_key", "n_docs").withColumn("taken", F.col("size") * copies)
    columns = [F.col(c).alias(name) for c, name in zip(docs.columns, names)]
    return mixed.select(*columns, "size", "source_size", "target", "taken")
