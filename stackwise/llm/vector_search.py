"""Exact search for the vectors with the largest inner products, block by block.

Similar vectors share a block, which knows the largest and smallest value of
each component. Summed over the components, these bound every product with a
query. Each query takes blocks in order of their bounds and stops as soon as
the next bound is below its k-th best score, which a small sample of the vectors
bounds from the start. Groups of queries and ranges of vectors meet in many
small tasks; each returns its best, and the best of these are the result.

How many blocks are skipped depends on the vectors: most of them where vectors
lie in clusters, hardly any where they point evenly in all directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "group int, size int, ids binary, vectors binary"
#: Vectors that bound the scores from the start, and how many of them gather the others around them in blocks.
SAMPLE, CENTRES = 2048, 64
#: Whole numbers up to here are exact as doubles, and up to here as 64-bit integers.
EXACT, LARGEST = 2.0**53, 2.0**63
NONE = np.iinfo(np.int64).min


def _pack(block_rows: int):
    """Turn rows of groups, ids and whole-number vectors into blocks, one group and vector length in each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(key: tuple[int, int]) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*held.pop(key)))
            columns = [*(pa.array([x], pa.int32()) for x in key), pa.array([ids.tobytes()], pa.binary()), pa.array([vectors.tobytes()], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["group", "size", "ids", "vectors"])

        for batch in batches:
            groups, sizes = batch.column("group").to_numpy(), batch.column("vector").value_lengths().to_numpy()
            for key in np.unique(np.stack((groups, sizes), axis=1), axis=0).tolist():
                group, size = key = tuple(key)
                rows = batch.filter(pa.array((groups == group) & (sizes == size)))
                vectors = rows.column("vector").flatten().to_numpy().reshape(-1, size)
                for start in range(0, len(vectors), block_rows):
                    part = slice(start, start + block_rows)
                    held.setdefault(key, []).append((rows.column("id").to_numpy()[part], vectors[part]))
                    if sum(len(ids) for ids, _ in held[key]) >= block_rows:
                        yield block(key)
        for key in list(held):
            yield block(key)

    return pack


def packed(rows: DataFrame, n_groups: int) -> DataFrame:
    """Blocks of rows (id, vector), each of one group.

    The row alone decides the group, so a task that runs again, with its rows in
    another order, sends every row to the same group as before.
    """
    grouped = rows.select(F.pmod(F.xxhash64("id", "vector"), F.lit(n_groups)).cast("int").alias("group"), "id", "vector")
    return grouped.repartition(n_groups, "group").mapInArrow(_pack(1024), BLOCK)


def _unpacked(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of all blocks of a table."""
    ids, vectors = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("ids", "vectors"))
    return ids, vectors.reshape(-1, size)


def similar_blocks(ids: np.ndarray, vectors: np.ndarray, centres: np.ndarray, block_rows: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Blocks of at most ``block_rows`` ids and vectors, which all have the same nearest centre."""
    near = centres.astype(np.float64)
    nearest = np.argmax(vectors.astype(np.float64) @ near.T - (near**2).sum(axis=1) / 2, axis=1)
    order = np.argsort(nearest, kind="stable")
    edges = np.flatnonzero(np.diff(nearest[order])) + 1
    parts = (part[i : i + block_rows] for part in np.split(order, edges) for i in range(0, len(part), block_rows))
    return [(ids[part], vectors[part]) for part in parts]


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, as doubles where these hold them."""
    left, right = queries.astype(np.float64), vectors.astype(np.float64)
    largest = np.linalg.norm(left, axis=1).max(initial=0) * np.linalg.norm(right, axis=1).max(initial=0)
    if largest >= LARGEST:
        raise ValueError("the vectors are too long: their inner products may not fit 64-bit whole numbers")
    return left @ right.T if largest < EXACT else queries @ vectors.T


def least_scores(query_ids: np.ndarray, queries: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """A score that the k-th best vector of each query reaches at least: the k-th best of a sample."""
    if len(sample) <= k:
        return np.full(len(queries), NONE)
    products = _products(queries, sample).astype(np.int64)
    products[query_ids[:, None] == sample_ids] = NONE
    return np.partition(products, -k, axis=1)[:, -k]


def best_in_blocks(query_ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of each query's k best vectors that score at least ``least``, best first.

    An id of -1 marks missing ones. The third result is the number of pairs of a query and a block that were compared.
    """
    positive, negative = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    highest, lowest = (np.array([f(v, axis=0) for _, v in blocks], np.float64) for f in (np.max, np.min))
    # doubles round sums beyond 2**53, so the bounds get room for that
    bounds = positive @ highest.T + negative @ lowest.T + (positive @ abs(highest).T - negative @ abs(lowest).T) * 2.0**-40
    order = np.argsort(-bounds, axis=1, kind="stable")
    best_ids, scores = np.full((len(queries), k), -1, np.int64), np.full((len(queries), k), NONE)
    active, compared = np.arange(len(queries)), 0
    for turn in range(len(blocks)):
        # a bound equal to the k-th score may still hold a smaller id
        active = active[bounds[active, order[active, turn]] >= np.maximum(scores[active, -1], least[active])]
        compared += len(active)
        turns = order[active, turn]
        for number in np.unique(turns).tolist():
            ids, vectors = blocks[number]
            who = active[turns == number]
            products = _products(queries[who], vectors)
            good = (products >= np.maximum(scores[who, -1], least[who])[:, None]) & (query_ids[who, None] != ids)
            for row in np.flatnonzero(good.any(axis=1)).tolist():
                query = who[row]
                all_ids = np.concatenate((best_ids[query], ids[good[row]]))
                all_scores = np.concatenate((scores[query], products[row, good[row]].astype(np.int64)))
                # ~x turns the order around without overflow
                top = np.lexsort((all_ids, ~all_scores))[:k]
                best_ids[query], scores[query] = all_ids[top], all_scores[top]
    return best_ids, scores, compared


def search(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5, scale: int = 256, block_rows: int = 1024, range_rows: int = 65536) -> DataFrame:
    """The k other vectors with the largest inner products, for every query row.

    Components are multiplied by ``scale`` and rounded down to whole numbers.
    Returns ``query_id``, ``rank`` from 1, the found id and ``score``; ties go to the
    smaller id. Vectors that are null, or hold null or non-finite components, take
    no part, nor do rows without an id. Only vectors of equal length are compared;
    rows that share an id are never matched with each other, and one that
    shares its id with another query is answered once. An empty table gives no
    rows. Vectors so long that a score may not fit a 64-bit whole number raise an error.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.filter(F.col(id_col).isNotNull() & finite & (F.size(vector_col) > 0))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), is_query.alias("asks"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_ranges, n_groups = max(1, n_rows // range_rows), max(1, n_queries // 1024)
    sample = rows.orderBy(F.xxhash64("id"), "id", "vector").select("id", "vector").limit(SAMPLE).collect()

    single = rows.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    questions = packed(single, n_groups).withColumn("range", F.explode(F.sequence(F.lit(0), F.lit(n_ranges - 1))))
    answers = packed(rows, n_ranges).withColumnRenamed("group", "range").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))

    def compare(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        size = key[0].as_py()
        found = [np.zeros(0, np.int64)] * 3
        if len(left) and len(right):
            known = [row for row in sample if len(row.vector) == size]
            known_ids, known = np.array([row.id for row in known], np.int64), np.array([row.vector for row in known], np.int64).reshape(-1, size)
            (query_ids, queries), (ids, answers) = _unpacked(left, size), _unpacked(right, size)
            blocks = similar_blocks(ids, answers, known[:CENTRES] if len(known) else answers[:1], block_rows)
            best, scores, _ = best_in_blocks(query_ids, queries, blocks, k, least_scores(query_ids, queries, known_ids, known, k))
            real = scores > NONE
            found = [np.repeat(query_ids, k)[real.ravel()], best[real], scores[real]]
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    keys = "size", "group", "range"
    best = questions.groupBy(*keys).cogroup(answers.groupBy(*keys)).applyInArrow(compare, "query_id long, id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
