"""Group documents whose weighted shingles agree, by consistent weighted sampling.

A document is the set of its runs of five words, each weighted by how often it
stands there and how rare it is in the corpus. Improved consistent weighted
sampling draws shingles so that two documents draw the same one with a chance
equal to their weighted Jaccard similarity. Documents that agree in all draws
of a band share a bucket, and its members are compared on their whole texts. A
small bucket forms its pairs. A larger one is cut into blocks, and a task finds all
similarities of a block by products of matrices, but returns only links that
connect its similar texts. Two blocks meet where texts of different groups are
left in them. So no two similar texts of a bucket stay apart, and rows are made for
texts and blocks, not for pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwise.llm.shared import join_facts, merged, saved
from stackwise.llm.texts import IS_WORD, Texts, blocks, mix, signed

SHINGLE = 5
#: Buckets of up to so many texts form their pairs.
FEW = 8
#: Texts and bytes of text of a block, about.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 8 << 20
BANDS, DRAWS = 16, 4
#: Large buckets of so many bands are compared whole; in the others only texts meet that these left apart.
FIRST_BANDS = 3
#: A shingle is known by this many bits; its place in the table of frequencies by the upper ones.
ID_BITS, CLASS_BITS = 44, 18
_ID_MASK = np.uint64((1 << ID_BITS) - 1)
#: A shingle of one document weighs at most this much more than one of all documents. The texts of a large
#: group share what the group makes common and differ in what is rare: a steeper scale would dissolve it.
RARITY = 0.25

_random = np.random.default_rng(41)
_ROWS = 4096
_RATE = _random.gamma(2.0, 1.0, (_ROWS, BANDS * DRAWS)).astype(np.float32)
_INVERSE_RATE = 1 / _RATE
_LOG_SCALE = np.log(_random.gamma(2.0, 1.0, (_ROWS, BANDS * DRAWS))).astype(np.float32) + np.float32(128)
_OFFSET = _random.random((_ROWS, BANDS * DRAWS), np.float32)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text, as text number and shingle in one value, and their counts.

    A text of fewer words is one shingle.
    """
    starts, ends, counts = texts.runs(IS_WORD)
    of_text = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    words = texts.fingerprints(starts, ends, lower=True)
    words = np.concatenate((words, np.zeros(SHINGLE - 1, np.uint64)))
    same_text = np.concatenate((of_text, np.full(SHINGLE - 1, len(texts), np.uint64)))
    values = np.zeros(len(of_text), np.uint64)
    for i in range(SHINGLE):
        inside = same_text[i : i + len(of_text)] == of_text
        values = values * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, words[i : i + len(of_text)], np.uint64(0))
    first = np.cumsum(counts) - counts
    place = np.arange(len(of_text)) - np.repeat(first, counts)
    whole = place <= np.maximum(np.repeat(counts, counts) - SHINGLE, 0)
    keys = np.sort((of_text[whole] << np.uint64(ID_BITS)) | (mix(values[whole]) >> np.uint64(64 - ID_BITS)))
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[new], np.diff(np.append(new, len(keys)))


def _class(keys: np.ndarray) -> np.ndarray:
    return ((keys & _ID_MASK) >> np.uint64(ID_BITS - CLASS_BITS)).astype(np.int64)


def draws(keys: np.ndarray, weights: np.ndarray, n_texts: int, rows: int = 4096) -> np.ndarray:
    """For every text and draw, the shingle drawn (with its rounded weight) as one number."""
    drawn = np.full((n_texts, BANDS * DRAWS), np.iinfo(np.uint64).max, np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    for at in range(0, len(keys), rows):
        part, log_weight = keys[at : at + rows], log_weights[at : at + rows, None]
        one, two, three = (((part >> np.uint64(s)) & np.uint64(_ROWS - 1)).astype(np.int64) for s in (0, 12, 24))
        offset = _OFFSET[three]
        level = log_weight * _INVERSE_RATE[one]
        level += offset
        np.floor(level, out=level)
        level -= offset
        level += 1
        level *= _RATE[one]
        # above 0 by its constant, so that the bits of the float sort like its value
        rank = np.subtract(_LOG_SCALE[two], level, out=level).view(np.uint32).astype(np.uint64)
        rank <<= np.uint64(32)
        rank |= (part & np.uint64(0xFFFFFFFF))[:, None]
        of_text = (part >> np.uint64(ID_BITS)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], of_text[1:] != of_text[:-1])))
        drawn[of_text[first]] = np.minimum(drawn[of_text[first]], np.minimum.reduceat(rank, first, axis=0))
    return drawn


def _rarity(docs: DataFrame) -> Broadcast:
    """Weights by shingle class: 1 for a class that all documents have, up to 1 + ``RARITY`` for one that none has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << CLASS_BITS) + 1, np.int64)
        for _, texts in blocks(batches, "text"):
            total[:-1] += np.bincount(_class(shingles(texts)[0]), minlength=1 << CLASS_BITS)
            total[-1] += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())], ["part"])

    def add(left: bytes, right: bytes) -> bytes:
        sums = np.frombuffer(zlib.decompress(left), np.int64) + np.frombuffer(zlib.decompress(right), np.int64)
        return zlib.compress(sums.tobytes(), 1)

    part = merged(docs.select("text").mapInArrow(count, "part binary"), add)
    total = np.frombuffer(zlib.decompress(part), np.int64) if part else np.zeros((1 << CLASS_BITS) + 1, np.int64)
    # several shingles of a text may fall into one class
    rarity = np.maximum(0, np.log((1 + total[-1]) / (1 + total[:-1]))) / np.log(2 + total[-1])
    return docs.sparkSession.sparkContext.broadcast((1 + RARITY * rarity).astype(np.float32))


def _signatures(docs: DataFrame, rarity: Broadcast) -> DataFrame:
    """Bucket numbers of every text that has words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            keys, counts = shingles(texts)
            drawn = mix(draws(keys, counts * rarity.value[_class(keys)], len(texts))).reshape(len(texts), BANDS, DRAWS)
            bands = np.zeros((len(texts), BANDS), np.uint64)
            for i in range(DRAWS):
                bands = mix(bands * np.uint64(3) + drawn[:, :, i])
            bands += np.arange(BANDS, dtype=np.uint64)
            some = np.bincount((keys >> np.uint64(ID_BITS)).astype(np.int64), minlength=len(texts)) > 0
            columns = [*batch.select(["id", "digest", "n_bytes"]).columns, *(signed(bands[:, i]) for i in range(BANDS))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "n_bytes", *(f"band{i}" for i in range(BANDS))]).filter(pa.array(some))

    schema = [docs.schema["id"], T.StructField("digest", T.StringType()), T.StructField("n_bytes", T.LongType()), *(T.StructField(f"band{i}", T.LongType()) for i in range(BANDS))]
    return docs.select("id", F.md5("text").alias("digest"), F.octet_length("text").cast("long").alias("n_bytes"), "text").mapInArrow(sign, T.StructType(schema))


def _alike(pairs: DataFrame, rarity: Broadcast, similarity: float) -> DataFrame:
    """Those pairs of ids whose texts have at least the given weighted Jaccard similarity."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            n = len(texts)
            sides = []
            for side in (texts, Texts(batch.column("leader_text"))):
                keys, counts = shingles(side)
                weights = counts * rarity.value[_class(keys)]
                sides.append((keys, weights, np.bincount((keys >> np.uint64(ID_BITS)).astype(np.int64), weights, n)))
            (keys, weights, total), (leader_keys, leader_weights, leader_total) = sides
            both, here, there = np.intersect1d(keys, leader_keys, assume_unique=True, return_indices=True)
            common = np.bincount((both >> np.uint64(ID_BITS)).astype(np.int64), np.minimum(weights[here], leader_weights[there]), n)
            alike = common >= similarity * (total + leader_total - common) - 1e-9
            yield batch.select(["id", "leader"]).filter(pa.array(alike))

    return pairs.mapInArrow(verify, T.StructType([pairs.schema["id"], pairs.schema["leader"]]))


def common_weights(of_text: np.ndarray, items: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """For every two texts, the weight of the items that both have; no text has an item twice."""
    _, column, holders = np.unique(items, return_inverse=True, return_counts=True)
    common = np.zeros((n_texts, n_texts))
    # items of few texts are added pair by pair
    rare = np.flatnonzero((holders[column] > 1) & (holders[column] < 32))
    rare = rare[np.argsort(column[rare], kind="stable")]
    for apart in range(1, 31):
        left, right = rare[:-apart], rare[apart:]
        same = column[left] == column[right]
        if not same.any():
            break
        at = of_text[left[same]] * n_texts + of_text[right[same]]
        common += np.bincount(at, weights[left[same]], n_texts**2).reshape(n_texts, n_texts)
    common += common.T
    often = np.flatnonzero(holders[column] >= 32)
    often = often[np.argsort(column[often], kind="stable")]
    place = np.cumsum(np.diff(column[often], prepend=-1) != 0) - 1
    for start in range(0, place[-1] + 1 if len(place) else 0, 2048):
        part = slice(*np.searchsorted(place, (start, start + 2048)))
        has, weighs = np.zeros((2, n_texts, 2048))
        has[of_text[often[part]], place[part] - start] = 1
        weighs[of_text[often[part]], place[part] - start] = weights[often[part]]
        common += weighs @ has.T
    return common


def first_connected(alike: np.ndarray) -> np.ndarray:
    """For each text the first one that it is connected with, itself if there is none before it."""
    first = np.full(len(alike), -1)
    for i in range(len(alike)):
        if first[i] < 0:
            reached = np.arange(len(alike)) == i
            new = reached
            while new.any():
                new = alike[new].any(axis=0) & ~reached
                reached = reached | new
            first[reached] = i
    return first


def _connecting(blocks_of: DataFrame, texts: DataFrame, rarity: Broadcast, similarity: float) -> DataFrame:
    """Links (id, leader) that connect all similar texts of each block; ``blocks_of`` has bucket, block and id."""

    def compare(table: pa.Table) -> pa.Table:
        parts, n = [], 0
        for _, some in blocks(table.combine_chunks().to_batches(), "text"):
            keys, counts = shingles(some)
            # the k-th occurrence of a shingle is an item of its own, so that what two texts share is a plain sum
            turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            keys = np.repeat(keys, counts)
            items = mix((keys & _ID_MASK) + turn.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            parts.append(((keys >> np.uint64(ID_BITS)).astype(np.int64) + n, items, rarity.value[_class(keys)].astype(np.float64)))
            n += len(some)
        of_text, items, weights = (np.concatenate(x) for x in zip(*parts))
        total = np.bincount(of_text, weights, n)
        common = common_weights(of_text, items, weights, n)
        alike = common >= similarity * (total[:, None] + total - common) - 1e-9
        first = first_connected(alike | alike.T)
        linked = np.flatnonzero(first != np.arange(n))
        ids = table.column("id")
        return pa.table({"id": ids.take(pa.array(linked)), "leader": ids.take(pa.array(first[linked]))})

    kind = texts.schema["id"].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("leader", kind)])
    return blocks_of.join(texts.hint("merge"), "id").groupBy("bucket", "block").applyInArrow(compare, schema)


def _n_blocks(n: Column, n_bytes: Column) -> Column:
    return F.greatest(F.ceil(n / BLOCK_TEXTS), F.ceil(n_bytes / BLOCK_BYTES))


def _across(members: DataFrame, links: DataFrame) -> DataFrame:
    """Blocks in which all members of a bucket meet that ``links`` do not connect yet.

    In a bucket only texts outside its largest class need to meet the others.
    Buckets with the same largest class mostly hold the same texts and are taken together.
    """
    classes = connected(links)
    named = members.join(classes, "id", "left").select("bucket", "id", "n_bytes", F.coalesce("class_id", "id").alias("class_id"))
    named = saved(named, "bucket-classes")
    sizes = named.groupBy("bucket", "class_id").agg(F.count("*").alias("n"))
    largest = saved(sizes.groupBy("bucket").agg(F.max_by("class_id", "n").alias("largest"), F.sum("n").alias("n")), "largest-classes")
    pooled = join_facts(named, largest, "bucket", "n").select("largest", "id", "class_id", "n_bytes").distinct()
    pooled = saved(pooled.withColumn("outside", F.col("class_id") != F.col("largest")), "pooled-buckets")
    outside = F.when(F.col("outside"), F.col("n_bytes"))
    pools = pooled.groupBy("largest").agg(
        F.count("*").alias("n"), _n_blocks(F.count("*"), F.sum("n_bytes")).alias("rows"), _n_blocks(F.count(outside), F.sum(outside)).alias("columns")
    )
    pools = saved(pools.filter("columns > 0"), "pools")
    dealt = join_facts(pooled, pools, "largest", "n")
    dealt = dealt.withColumn("row", F.pmod(F.xxhash64("id"), "rows")).withColumn("column", F.pmod(F.xxhash64("id", F.lit("column")), "columns"))
    every = dealt.withColumn("column", F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda row: row != F.col("row"))
    visiting = dealt.filter("outside").withColumn("row", F.explode(others))
    return every.unionByName(visiting).select(F.col("largest").alias("bucket"), (F.col("row") * F.col("columns") + F.col("column")).alias("block"), "id")


def _links(buckets: DataFrame, docs: DataFrame, rarity: Broadcast, similarity: float) -> DataFrame:
    """Pairs (id, leader) that connect all similar texts of every bucket."""
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("n_bytes").alias("all_bytes")).filter("n > 1")
    members = saved(join_facts(buckets, saved(sizes, "bucket-sizes"), "bucket", "n"), "bucket-members")
    # The members grow with the corpus, so they are never broadcast, and neither are their texts below.
    texts = saved(docs.select("id", "text").join(members.select("id").distinct().hint("merge"), "id", "left_semi"), "bucket-texts")

    together = members.filter(F.col("n") <= FEW).groupBy("bucket").agg(F.collect_set("id").alias("ids"))
    pairs = together.select("ids", F.explode("ids").alias("leader"))
    pairs = pairs.select(F.explode(F.filter("ids", lambda other: other > F.col("leader"))).alias("id"), "leader").distinct()
    leading = texts.select(F.col("id").alias("leader"), F.col("text").alias("leader_text"))
    compared = pairs.join(texts.hint("merge"), "id").join(leading.hint("merge"), "leader").select("id", "leader", "text", "leader_text")
    links = saved(_alike(compared, rarity, similarity), "similar-pairs")

    large = members.filter(F.col("n") > FEW).withColumn("n_blocks", _n_blocks(F.col("n"), F.col("all_bytes")))
    # dealt anew in each bucket, so that a text meets others each time
    large = saved(large.withColumn("block", F.pmod(F.xxhash64("bucket", "id"), "n_blocks")), "large-buckets")
    first = large.filter(F.col("band") < FIRST_BANDS)
    if not first.isEmpty():
        links = links.unionByName(saved(_connecting(first.select("bucket", "block", "id"), texts, rarity, similarity), "block-links"))
    # most members of the other buckets are connected by now, and those need not meet again
    if not large.isEmpty():
        links = links.unionByName(saved(_connecting(_across(large, links), texts, rarity, similarity), "links-across"))
    return links


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected with, as (id, class_id).

    Every round replaces each id by the smallest among itself and its neighbours;
    links within one id disappear.
    """
    edges = saved(links.select(F.col("id").alias("a"), F.col("leader").alias("b")), "links")
    classes = saved(edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct().withColumn("class_id", F.col("id")), "classes")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        nearest = saved(both.groupBy("a").agg(F.min("b").alias("near"), F.count("*").alias("n")).select("a", F.least("a", "near").alias("up"), "n"), "nearest")
        moved = join_facts(edges, nearest, "a", "n").select(F.col("up").alias("x"), F.col("b").alias("a"))
        edges = saved(join_facts(moved, nearest, "a", "n").filter("x != up").select(F.col("x").alias("a"), F.col("up").alias("b")).distinct(), "links")
        sizes = classes.groupBy(F.col("class_id").alias("a")).agg(F.count("*").alias("n"))
        steps = saved(sizes.join(nearest.select("a", "up"), "a", "left").select("a", F.coalesce("up", "a").alias("up"), "n"), "steps")
        classes = saved(join_facts(classes.withColumnRenamed("class_id", "a"), steps, "a", "n").select("id", F.col("up").alias("class_id")), "classes")
    return classes


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Assign documents to classes of near duplicates.

    Two texts belong together if their runs of five words, weighted by frequency
    and rarity, have a Jaccard similarity of ``similarity`` or more, directly or
    through others. Returns (id, ``class_id``) for every document in a class of two
    or more, where ``class_id`` is the smallest id of the class. A text of fewer
    words is compared as a whole; texts without words and rows without an id are in
    no class. Rows that share an id are one document.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL AND text IS NOT NULL")
    rarity = _rarity(texts)
    signatures = saved(_signatures(texts, rarity), "signatures")
    bands = [F.max(f"band{i}").alias(f"band{i}") for i in range(BANDS)]
    distinct = saved(signatures.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n_equal"), F.max("n_bytes").alias("n_bytes"), *bands), "distinct-texts")
    buckets = distinct.select(F.posexplode(F.array(*(f"band{i}" for i in range(BANDS)))).alias("band", "bucket"), F.col("first").alias("id"), "n_bytes")
    classes = connected(_links(buckets, texts, rarity, similarity)).withColumnRenamed("id", "first")
    facts = distinct.select("digest", "first", "n_equal").join(classes, "first", "left").filter("n_equal > 1 OR class_id IS NOT NULL")
    facts = facts.withColumn("class_id", F.coalesce("class_id", "first"))
    facts = saved(facts.drop("first"), "text-classes")
    members = join_facts(signatures.select("id", "digest").withColumn("key", F.xxhash64("digest")), facts.withColumn("key", F.xxhash64("digest")).withColumnRenamed("digest", "of"), "key", "n_equal")
    return members.filter("digest = of").groupBy("id").agg(F.min("class_id").alias("class_id")).withColumnRenamed("id", id_col)
