"""All stages of the corpus pipeline on a small folder of made-up tables."""

import random

import corpus_pipeline

WORDS = [a + b for a in ("ka", "mo", "ti", "sé", "lu", "ro") for b in ("n", "s", "ra", "vel", "dü", "k")]


def _text(seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_each_stage_takes_out_its_part_and_nothing_else(spark, tmp_path):
    shared_line, item = _text("line", 30), _text("item", 40)
    texts = {i: _text(i) for i in range(1000, 1240)}
    texts |= {i: _text(i) + " grobian" for i in range(100, 130)}  # counts as toxic
    texts |= {1300: texts[1003], 1301: texts[1003] + " more", 202: f"{_text(202)}\n{shared_line}", 203: f"{_text(203)}\n{shared_line}"}
    texts |= {204: f"{_text(204, 300)} {item}", 205: item, 206: None, 207: ""}
    rows = [(i, t, "xx", "s", len(t or ""), "kept") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(100 <= i < 130)) for i in texts if i < 200 or 1000 <= i < 1240], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left, kept = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        left = spark.createDataFrame(stage(spark, left, str(tmp_path)).collect(), left.schema) if name != "source_mix" else stage(spark, left, str(tmp_path))
        kept[name] = {r["doc_id"]: r["text"] for r in left.collect()}
    clean = set(texts) - set(range(100, 130))
    assert set(kept["toxicity"]) == set(kept["line_dedup"]) == clean
    assert shared_line in kept["line_dedup"][202] and shared_line not in kept["line_dedup"][203]
    assert kept["line_dedup"][1300] == "" and set(kept["near_duplicates"]) == clean - {1301}
    assert 205 not in kept["benchmark_decontamination"] and item not in kept["benchmark_decontamination"][204]
    assert set(kept["source_mix"]) <= set(kept["benchmark_decontamination"])
    assert {r["key"] for r in left.collect()} == {"kept"} and all(r["taken"] > 0 for r in left.collect())
