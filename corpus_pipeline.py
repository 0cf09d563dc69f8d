"""Clean a corpus and mix it to target shares, stage by stage.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of tables. ``run`` writes what a stage returns as Parquet
in the cluster's shared folder and gives the next stage that table, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwise.llm import toxicity as tox
from stackwise.llm.decontaminate import decontaminate
from stackwise.llm.line_dedup import drop_repeated_lines
from stackwise.llm.mixing import mix_sources
from stackwise.llm.near_duplicates import group_near_duplicates
from stackwise.llm.queries import rotating_weights, table
from stackwise.llm.shared import saved


def _with_text_of(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    model = tox.train(docs, table(spark, data_dir, "labels", "doc_id", "toxic"))
    return tox.score(docs, model).filter("score < 0.3").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out of all documents but the first that holds them."""
    return _with_text_of(drop_repeated_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    extra = group_near_duplicates(docs).filter("doc_id != class_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out, and leave out documents that consist mostly of them."""
    return _with_text_of(decontaminate(docs, table(spark, data_dir, "benchmark")).filter("NOT too_close"), docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents so that the sources reach their shares; ``taken`` counts words, repeats included."""
    return mix_sources(docs, rotating_weights(docs)).filter("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("source_mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
