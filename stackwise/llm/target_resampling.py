"""Draw the documents that look most like a target collection.

Words, and runs of a few words, are counted in hashed buckets in both
collections. A bucket that is more frequent in the target gains, and a document
weighs the sum of its features' gains. Random noise on the weights turns the
highest scores into a sample without repeats, in proportion to likeness.

The lowest score that is drawn comes from a quickselect over all tasks: random
documents are pivots, exact counts below, at and above each show between which
two the limit lies, and only the rows there take part in the next round.
Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwise.llm.shared import merged, saved
from stackwise.llm.texts import WORD_BYTES
from stackwise.operators.order import numbered

#: Bytes of a text that are split into words at a time.
STRETCH = 1 << 20
PIVOTS = 32


def runs_of_words(text: bytes, longest: int) -> Iterator[tuple[int, list[bytes]]]:
    """The number of words and all runs of 1 to ``longest`` words, stretch by stretch."""
    text = text.translate(WORD_BYTES)
    before: list[bytes] = []
    at = 0
    while at < len(text):
        end = text.find(b" ", at + STRETCH)
        end = len(text) if end < 0 else end
        new = text[at:end].split()
        words, runs = before + new, list(new)
        for n in range(2, longest + 1):
            ending_here = words[max(0, len(before) + 1 - n) :]
            runs += map(b" ".join, zip(*(ending_here[i:] for i in range(n))))
        yield len(new), runs
        before = words[max(0, len(words) + 1 - longest) :]
        at = end


def _buckets(text: bytes, longest: int, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    for n_words, runs in runs_of_words(text, longest):
        yield n_words, np.fromiter(map(crc32, runs), np.int64, len(runs)) % n_buckets


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in column.cast(pa.large_binary()))


def _counts(texts: DataFrame, longest: int, n_buckets: int) -> list[int]:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                for _, buckets in _buckets(text, longest, n_buckets):
                    total += np.bincount(buckets, minlength=n_buckets)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    def add(left: bytes, right: bytes) -> bytes:
        return (np.frombuffer(left, np.int64) + np.frombuffer(right, np.int64)).tobytes()

    part = merged(texts.mapInArrow(count, "part binary"), add)
    return np.frombuffer(part, np.int64).tolist() if part else [0] * n_buckets


def gains(source: list[int], target: list[int]) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    n = len(source)
    all_source, all_target = sum(source) + n, sum(target) + n
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source, target)], np.int64)


def kth_key(rows: DataFrame, k: int, pivots: int = PIVOTS) -> Column:
    """The k-th smallest value, from 1, of the struct column ``key``, as a literal. ``rows`` must hold k rows."""
    kind = rows.schema["key"].dataType

    def literal(key: T.Row) -> Column:
        return F.struct(*(F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(key, kind)))

    live, turn = rows.select("key"), 0
    while True:
        drawn = live.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(pivots).collect()
        keys = sorted({row["key"] for row in drawn})
        smaller = F.size(F.filter(F.array(*map(literal, keys)), lambda pivot: pivot < F.col("key")))
        place = F.struct(smaller.alias("smaller"), F.array_contains(F.array(*map(literal, keys)), F.col("key")).alias("equal"))
        for row in sorted(live.groupBy(place.alias("place")).count().collect()):
            if k <= row["count"]:
                break
            k -= row["count"]
        smaller, equal = row["place"]
        if equal:
            return literal(keys[smaller])
        if smaller > 0:
            live = live.filter(F.col("key") > literal(keys[smaller - 1]))
        if smaller < len(keys):
            live = live.filter(F.col("key") < literal(keys[smaller]))
        turn += 1


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 10,
    longest: int = 1,
    n_buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Rank the ``percent`` % of the documents that are drawn for their likeness to the target's texts.

    Documents of fewer than ``min_words`` words and rows without an id are never
    drawn and don't count for the share. Returns one row per input row: the id,
    ``n_features``, ``weight``, ``score`` (null without an id) and ``rank`` (1 for the
    highest score, ties by smaller id; null if not drawn). A null text is empty,
    an empty table on either side holds no features, and rows that share an id
    are drawn one by one. Other columns play no part. The draw depends on ids and
    ``seed`` only, so it repeats.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gain = gains(_counts(texts.select("text"), longest, n_buckets), _counts(target.select(text_col), longest, n_buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(_texts(batch.column("text"))):
                for n_words, buckets in _buckets(text, longest, n_buckets):
                    found[:, i] += n_words, len(buckets), gain[buckets].sum()
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found)], ["id", "n_words", "n_features", "weight"])

    fields = [texts.schema["id"], *(T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight"))]
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = texts.mapInArrow(weigh, T.StructType(fields)).withColumn("score", F.col("weight") + noise)
    scored = saved(scored.withColumn("key", F.struct((-F.col("score")).alias("down"), "id")), "likeness")

    may_be_drawn = F.col("id").isNotNull() & (F.col("n_words") >= min_words)
    n_drawn = scored.filter(may_be_drawn).count() * percent // 100
    drawn = may_be_drawn & (F.col("key") <= kth_key(scored.filter(may_be_drawn), n_drawn)) if n_drawn else F.lit(False)
    # more rows than wanted can only be copies of the last id
    ranked = numbered(scored.filter(drawn), ["key"], "at").withColumn("rank", F.when(F.col("at") < n_drawn, F.col("at") + 1)).drop("at")
    others = scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
