"""Text operators against plain versions, on small made-up texts with odd rows."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackwise.llm import near_duplicates
from stackwise.llm import toxicity as tox
from stackwise.llm.decontaminate import decontaminate
from stackwise.llm.language_model import score_texts
from stackwise.llm.license_scan import scan_licenses
from stackwise.llm.line_dedup import drop_repeated_lines
from stackwise.llm.mixing import mix_sources
from stackwise.llm.near_duplicates import group_near_duplicates
from stackwise.llm.repeated_passages import remove_repeated_passages
from stackwise.llm.url_filter import judge_urls
from stackwise.llm.vector_search import search

WORDS = [a + b for a in ("ka", "mo", "ti", "sé", "lu", "ro") for b in ("n", "s", "ra", "vel", "dü", "k")]


def _text(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, and null, empty and repeated rows."""
    shared, base = _text("shared", 120), _text("base", 200)
    near = base.split()
    near[100] = "changed"
    texts = [_text(i, 40 + 10 * i) for i in range(12)]
    texts += [base, base, " ".join(near), f"{_text(90, 30)}\n{shared}\n{_text(91, 30)}", f"{shared}\n  {shared.upper()} ", "ab" * 700]
    texts += [None, "", "\n\n", " one "]
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, -1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "a row without an id", "s1", 0)], "doc_id long, text string, source string, n_words int")


def _texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect() if r["doc_id"] is not None}


def test_lines_stay_in_their_first_document(docs):
    texts = _texts(docs)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in drop_repeated_lines(docs).collect()}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        assert got[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert got[None] == ("a row without an id", 1, 0)


def test_repeated_passages_go_everywhere(docs):
    raw = {i: text.encode() for i, text in _texts(docs).items()}
    windows = collections.Counter(text[k : k + 400] for text in raw.values() for k in range(len(text) - 399))
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in remove_repeated_passages(docs).collect()}
    for i, text in raw.items():
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 399):
            if windows[text[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert got[i] == (kept, len(text) - len(kept), int((gone[1:] < gone[:-1]).sum()))


def test_near_copies_share_a_class(docs):
    classes = {r["doc_id"]: r["class_id"] for r in group_near_duplicates(docs).collect()}
    assert classes == {12: 12, 13: 12, 14: 12}


def test_benchmark_windows_are_cut_out(spark, docs):
    texts = _texts(docs)
    items = [("a", " ".join(texts[3].split()[5:25])), ("b", "One"), ("c", None), ("c", "..."), (None, "kan")]
    found = decontaminate(docs, spark.createDataFrame(items, "item_id string, text string"), block_words=5)
    got = {r["doc_id"]: r for r in found.collect()}
    assert (got[3]["n_hit"], got[3]["item_ids"], got[3]["n_words"]) == (20, ["a"], 70)
    assert got[3]["text"].split() == texts[3].split()[:5] + texts[3].split()[25:]
    assert (got[21]["n_hit"], got[21]["item_ids"], got[21]["too_close"]) == (1, ["b"], True)
    assert sum(r["n_hit"] for r in got.values()) == 21 and got[18]["text"] is None


def test_licence_phrases_and_altered_notices(spark):
    texts = [
        "Under the MIT License, under the mit license!", "cc by\nnc", "apache license, version 3", None, "",
        "Permission is hereby granted, wholly free of charge, to any person obtaining a copy of the software",
    ]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    rows = {r["doc_id"]: (r["n_words"], r["n_exact"], r["first_word"], r["last_word"], r["exact_labels"], r["labels"]) for r in got}
    assert rows[0] == (8, 2, 0, 4, ["mit"], ["mit"]) and rows[1] == (3, 1, 0, 0, ["cc-by-nc"], ["cc-by-nc"])
    assert rows[2][1:] == rows[3][1:] == rows[4][1:] == (0, None, None, [], []) and rows[5][1:] == (0, None, None, [], ["mit"])


def test_url_rules_and_terms(spark):
    urls = ["http://a.Shop.example/x/1?q", "http://shop.example/y", "https://casino.example/", "http://free-ads.example/", "http://adsorb.example", None, "shop.example/x/"]
    rules = [("block", "example", "/x/"), ("allow", "shop.example", "/x/")]
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()]
    assert got[0] == ("a.shop.example", "/x/1", "shop.example/x/", "allow") and got[1][2:] == (None, "allow")
    assert [x[3] for x in got[2:]] == ["block", "block", "allow", "allow", "allow"] and got[5][:2] == got[6][:2] == ("", "")


def test_classifier_finds_unseen_toxic_texts(spark):
    """Made-up labels: texts with the invented word 'grobian' count as toxic."""
    rows = [(i, _text(i, 30) + (" Grobian" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = tox.train(table.drop("toxic"), table.filter("doc_id < 300").select("doc_id", "toxic"))
    scored = tox.score(table, model).filter("doc_id >= 300").collect()
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in scored)


def test_markov_model_beats_single_words(spark):
    """Two made-up languages that never mix: the latent state should tell them apart."""
    halves = WORDS[::2], WORDS[1::2]
    rows = [(i, " ".join(random.Random(i).choices(halves[i % 2], k=60))) for i in range(300)] + [(300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_texts(docs, F.col("doc_id") % 5 != 0).filter("doc_id % 5 = 0").collect()
    assert len(got) == 61 and all(r["n_tokens"] == r["n_known"] for r in got)
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got) + 500


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.3, (300, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1050, [float("nan")] * 8)]
    got = search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, block_rows=16, range_rows=32)
    whole = np.floor(256 * vectors)
    want = set()
    for i in range(0, 300, 50):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:5]
        want |= {(i, rank + 1, int(j), int(scores[j])) for rank, j in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want


def test_mix_reaches_its_targets(spark):
    rows = [(i, _text(i, 5 + i % 20), [None, "a", "b"][min(i % 7, 2)]) for i in range(1500)]
    rows += [(1500, "", "a"), (1501, None, None), (1502, "   ", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([(None, 5.0), ("a", 2.0), ("b", 1.0)], "source string, weight double")
    got = mix_sources(docs, weights, few=50).toPandas()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by.source_size).all() and by.target.sum() == pytest.approx(1.5 * by["size"].sum())
    assert (by.target <= 2 * by["size"]).all() and ((by.taken - by.target).abs() <= 25).all()
    assert (got.taken <= 2 * got["size"]).all()


def test_mix_takes_a_source_of_one_document_among_many(spark):
    """Made-up sources: one holds a single document of 2,000."""
    docs = spark.range(2000).selectExpr("id AS doc_id", "'one two three' AS text", "IF(id = 77, 'rare', 'common') AS source")
    weights = spark.createDataFrame([("common", 1.0), ("rare", 1.0)], "source string, weight double")
    got = {r["source"]: (r["n"], r["source_size"]) for r in mix_sources(docs, weights).groupBy("source", "source_size").agg(F.count("*").alias("n")).collect()}
    assert got == {"common": (1999, 5997), "rare": (1, 3)}


@pytest.mark.parametrize("job", [drop_repeated_lines, remove_repeated_passages, group_near_duplicates, scan_licenses])
def test_empty_tables_give_empty_results(docs, job):
    assert job(docs.filter("false")).count() == 0


def test_near_copies_of_one_text_are_linked_as_all_pairs_are(spark):
    """Copies of one made-up text with from none to many words changed; some are alike, most are not."""
    base, rows = _text("origin", 150).split(), []
    for i in range(120):
        rng, words = random.Random(i), list(base)
        for k in rng.sample(range(150), i % 24):
            words[k] = f"new{i}x{k}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(text.split()[k : k + 5]) for k in range(146)} for i, text in rows}
    alike = lambda a, b, s: len(a & b) >= s * len(a | b)
    got = {r["doc_id"]: r["class_id"] for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # the weights move a similarity a little, so texts near the threshold may fall on either side
    sure = {i for i in sets if alike(sets[i], sets[0], 0.84)}
    never = {i for i in sets if not any(alike(sets[i], sets[j], 0.76) for j in sets if j != i)}
    assert len(sure) > 10 and len(never) > 30
    assert {got.get(i) for i in sure} == {0} and not never & set(got)


@pytest.mark.parametrize("block_texts", [1024, 64])
def test_copies_that_are_only_like_their_original_join_it(spark, monkeypatch, block_texts):
    """1,000 made-up copies of one text, each with five other words changed: like the original, not like each other."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    base, rows = _text("original", 300).split(), []
    for i in range(1001):
        words = list(base)
        for k in random.Random(i).sample(range(300), 5) if i else ():
            words[k] = f"new{i}x{k}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(text.split()[k : k + 5]) for k in range(296)} for _, text in rows]
    assert all(len(s & sets[0]) >= 0.8 * len(s | sets[0]) for s in sets)
    got = {r["doc_id"]: r["class_id"] for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict.fromkeys(range(1001), 0)


def test_toxicity_without_labels_and_with_clashing_columns(spark):
    rows = [(i, "plain words here" if i % 2 else "grobian words here", 9, "x") for i in range(40)] + [(40, None, 9, "x"), (41, "long " * 200_000, 9, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int, turn string")
    labels = table.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("toxic"))
    for none in (labels.filter("false"), labels.withColumn("toxic", F.lit(None).cast("int"))):
        assert {r["score"] >= 0.3 for r in tox.score(table, tox.train(table, none)).collect()} == {False}
    scored = tox.score(table, tox.train(table, labels.filter("doc_id < 30")))
    assert scored.columns == [*table.columns, "score"]
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 2 == 0) for r in scored.filter("doc_id < 40").collect())
    assert tox.score(table.filter("false"), tox.train(table.filter("false"), labels)).collect() == []


def test_mix_keeps_columns_of_any_name(spark):
    names = ["key", "source_key", "cut", "rest", "n_docs", "epochs"]
    docs = spark.range(50).selectExpr("id AS doc_id", "'a b c' AS text", "'s' AS source", *(f"id + {i} AS {n}" for i, n in enumerate(names)))
    got = mix_sources(docs, spark.createDataFrame([("s", 1.0)], "source string, weight double"))
    assert got.columns == [*docs.columns, "size", "source_size", "target", "taken"]
    assert all([r[n] - r["doc_id"] for n in names] == list(range(6)) for r in got.collect())
