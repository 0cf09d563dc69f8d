"""The vector search against all products, and how it deals out queries and skips blocks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackwise.llm.vector_search import best_in_blocks, least_scores, packed, search, similar_blocks


def test_the_group_of_a_row_does_not_depend_on_the_order_of_rows(spark):
    queries = spark.range(5000).select("id", F.array(F.col("id"), F.lit(1).cast("long")).alias("vector"))
    found = []
    for rows in (queries.repartition(3), queries.orderBy(F.desc("id"))):
        blocks = packed(rows, 4).collect()
        found.append(sorted((i, b["group"]) for b in blocks for i in np.frombuffer(b["ids"], np.int64).tolist()))
    assert found[0] == found[1] and [i for i, _ in found[0]] == list(range(5000))


def test_blocks_of_other_clusters_are_skipped_without_losing_a_neighbour():
    rng = np.random.default_rng(3)
    clusters = rng.normal(0, 100, (20, 32))
    vectors = np.floor(clusters[rng.integers(0, 20, 4000)] + rng.normal(0, 5, (4000, 32))).astype(np.int64)
    ids = rng.permutation(4000)
    blocks = similar_blocks(ids, vectors, vectors[:64], 256)
    query_ids, queries = ids[::50], vectors[::50]
    found, scores, compared = best_in_blocks(query_ids, queries, blocks, 5, least_scores(query_ids, queries, ids[:500], vectors[:500], 5))
    assert sorted(np.concatenate([i for i, _ in blocks])) == list(range(4000))
    assert compared < 0.3 * len(queries) * len(blocks)
    products = queries @ vectors.T
    for row, query in enumerate(query_ids):
        best = sorted((-int(s), int(i)) for s, i in zip(products[row], ids) if i != query)[:5]
        assert list(zip((-scores[row]).tolist(), found[row].tolist())) == best


def test_search_equals_all_products_with_odd_and_large_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 4]) for i in range(300)]
    rows += [(300, [9e6, 0.0, 1.0, 0.5]), (301, [9e6, 0.25, 0.0, -1.0]), (302, [1e7, 0.0, 0.0, 0.0])]
    odd = [(350, None), (400, [1.0, None, 0.0, 0.0]), (450, [math.inf, 0.0, 0.0, 0.0]), (500, [math.nan] * 4), (None, [1.0] * 4), (550, []), (600, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("another column"))
    got = {}
    for r in search(table, F.col("vec_id") % 50 == 0, block_rows=16, range_rows=100).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    want = {}
    for q in range(0, 301, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want[q] = [(i, -s) for s, i in scores]
    assert got == want
    assert search(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_scores_beyond_64_bits_are_an_error(spark):
    table = spark.createDataFrame([(0, [1e12]), (1, [1e12])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too long"):
        search(table, F.col("vec_id") == 0).collect()
