"""Resampling towards a target against a plain version, on made-up texts with odd rows."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from stackwise.llm import target_resampling
from stackwise.llm.target_resampling import kth_key, resample, runs_of_words


def _features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(docs, target, percent, longest, n_buckets, min_words):
    bucket = lambda feature: zlib.crc32(feature.encode()) % n_buckets
    source = collections.Counter(bucket(f) for _, text in docs for f in _features(text, longest)[1])
    wanted = collections.Counter(bucket(f) for text in target for f in _features(text, longest)[1])
    all_source, all_target = sum(source.values()) + n_buckets, sum(wanted.values()) + n_buckets
    rows, ranked = {}, []
    for i, text in docs:
        words, features = _features(text, longest)
        weight = sum(
            math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_target))) for b in map(bucket, features)
        )
        chance = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
        if len(words) >= min_words:
            ranked.append((-rows[i][2], i))
    for rank, (_, i) in enumerate(sorted(ranked)[: len(ranked) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


@pytest.mark.parametrize("stretch", [1, 9, 1 << 20])
def test_runs_cross_the_stretches_of_a_long_text(monkeypatch, stretch):
    monkeypatch.setattr(target_resampling, "STRETCH", stretch)
    text = "One two, 3 four! é six"
    parts = list(runs_of_words(text.encode(), 3))
    assert sum(n for n, _ in parts) == 6
    assert sorted(run.decode() for _, runs in parts for run in runs) == sorted(_features(text, 3)[1])


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (35, 3), (100, 2)])
def test_resampling_equals_a_plain_one(spark, percent, longest):
    rng = random.Random(percent)
    words = ["Um", "über", "x1", "-", "_", "THE", "the", "\n", "é"]
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(40)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "the über " * 5000), (303, docs[0][1])]
    target = ["The über x1 the", None, "über über"]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, key string").repartition(6)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(rows, items, percent=percent, longest=longest, n_buckets=50, min_words=5)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain_resample(docs, target, percent, longest, 50, 5)


def test_copies_are_drawn_one_by_one_and_rows_without_an_id_never(spark):
    rows = spark.createDataFrame([(1, "a b c")] * 40 + [(None, "a b c")] * 10, "doc_id long, text string")
    got = resample(rows, rows.limit(0), percent=50, min_words=1).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 21))
    assert all(r["score"] is None and r["rank"] is None for r in got if r["doc_id"] is None)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert resample(nothing, nothing).collect() == []


def test_kth_key_among_many_equal_ones(spark):
    values = [(v, i % 3) for i, v in enumerate([7] * 200 + list(range(100)))]
    rows = spark.createDataFrame(values, "a int, b int").select(F.struct("a", "b").alias("key"))
    for k in (1, 8, 57, 150, 300):
        assert tuple(spark.range(1).select(kth_key(rows, k, pivots=3).alias("k")).first()[0]) == sorted(values)[k - 1]
