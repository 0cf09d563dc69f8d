"""Corpus jobs over a folder of tables, with the settings used in production.

Each takes the session and the folder and covers its whole table. They return
what a reader needs to follow the outcome; the operators return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackwise.llm import toxicity as tox
from stackwise.llm.decontaminate import decontaminate
from stackwise.llm.line_dedup import drop_repeated_lines
from stackwise.llm.language_model import score_texts
from stackwise.llm.license_scan import scan_licenses
from stackwise.llm.mixing import mix_sources
from stackwise.llm.near_duplicates import group_near_duplicates
from stackwise.llm.packing import pack_texts
from stackwise.llm.repeated_passages import remove_repeated_passages
from stackwise.llm.target_resampling import resample
from stackwise.llm.url_filter import judge_urls
from stackwise.llm.vector_search import search

#: Parts of the web that are always let in or kept out.
HOST_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or "*")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document go because an earlier document holds them."""
    kept = drop_repeated_lines(table(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    found = decontaminate(table(spark, data_dir, "documents", "doc_id", "text"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes because the same 400 bytes stand elsewhere."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be crawled, judged by address alone."""
    return judge_urls(table(spark, data_dir, "pages", "page_id", "url"), HOST_RULES)


def held_out(id_col: str, folds: int) -> Column:
    """A fixed share of the documents that no model learns from; never those without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 2, F.lit(False))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, by a classifier that learned from three quarters of the labels."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    labels = table(spark, data_dir, "labels", "doc_id", "toxic").filter(~held_out("doc_id", 4))
    scored = tox.score(docs, tox.train(docs, labels))
    return scored.select("doc_id", held_out("doc_id", 4).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names, and where."""
    found = scan_licenses(table(spark, data_dir, "documents", "doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.col("n_exact").alias("n_base"), "first_word", "last_word",
        F.concat_ws(",", "exact_labels").alias("base_labels"), F.concat_ws(",", "labels").alias("labels"), "score",
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours, by inner product, of every fiftieth vector."""
    return search(table(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 in turn for the sources in order of their names, a missing name last."""
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return docs.select("source").distinct().select("source", F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (order - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = table(spark, data_dir, "documents", "doc_id", "text", "source")
    return mix_sources(docs, rotating_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of each document; the smallest id of a class is the one to keep."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    classes = group_near_duplicates(docs)
    class_id = F.coalesce("class_id", "doc_id")
    return docs.select("doc_id").join(classes, "doc_id", "left").select("doc_id", class_id.alias("class_id"), (class_id == F.col("doc_id")).alias("is_kept"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's text is, by models that learned from six sevenths of the documents."""
    scores = score_texts(table(spark, data_dir, "documents", "doc_id", "text"), ~held_out("doc_id", 7))
    return scores.withColumn("held_out", held_out("doc_id", 7)).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2,048 tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        packed = pack_texts(table(spark, data_dir, "documents", "doc_id", "text"), ranks.read())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents drawn for their likeness to the benchmark texts."""
    return resample(table(spark, data_dir, "documents", "doc_id", "text"), table(spark, data_dir, "benchmark"))
