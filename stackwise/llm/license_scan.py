"""Find licence phrases and notices in texts by diagonal voting, in Spark SQL alone.

Every run of three words of a text meets, by its hash, the places where known
phrases hold the same three words. Text place minus phrase place is the
diagonal of a match: a phrase that stands there whole has all its votes on one
diagonal. A notice with words added or left out spreads its votes over
neighbouring diagonals, which are merged before its coverage is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3

#: Phrases that count only where they stand whole: label, words.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: Notices that may be altered: label, words.
NOTICES = (
    ("all-rights-reserved", "all rights reserved"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution"),
)


def _gram_hash(words: Column, at: Column) -> Column:
    return F.xxhash64(*(F.get(words, at + i) for i in range(GRAM)))


def phrase_grams(spark: SparkSession, phrases: tuple[tuple[str, str], ...], notices: tuple[tuple[str, str], ...]) -> DataFrame:
    """One row for each place of three words in a phrase or notice."""
    rows = [(n, label, n < len(phrases), words.split()) for n, (label, words) in enumerate((*phrases, *notices))]
    table = spark.createDataFrame(rows, "phrase int, label string, exact boolean, words array<string>")
    places = F.sequence(F.lit(0), F.size("words") - GRAM)
    table = table.withColumn("n_grams", F.size("words") - GRAM + 1).withColumn("place", F.explode(places))
    return table.withColumn("gram", _gram_hash(F.col("words"), F.col("place"))).drop("words")


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: tuple[tuple[str, str], ...] = PHRASES,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    min_coverage: float = 0.6,
    max_shift: int = 3,
) -> DataFrame:
    """Label each document with the licences that its text names.

    Words are runs of letters, digits and non-ASCII characters; case of A-Z does not
    count. Returns the id with ``n_words``, ``n_exact`` (places of whole phrases),
    ``first_word`` and ``last_word`` (smallest and largest start of these, from 0, or
    null), ``exact_labels``, ``labels`` (with those of notices of which at least
    ``min_coverage`` is found; both sorted arrays) and ``score`` (the best coverage).
    A null or empty text has no words. Rows equal in id and text give one row.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.filter(F.split(F.translate(F.coalesce(F.col(text_col), F.lit("")), upper, lower), SEPARATORS), lambda word: word != "")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), words.alias("words"))
    places = F.when(F.size("words") >= GRAM, F.sequence(F.lit(0), F.size("words") - GRAM)).otherwise(F.array().cast("array<int>"))
    grams = F.transform(places, lambda at: F.struct(at.alias("at"), _gram_hash(F.col("words"), at).alias("gram")))
    # a first entry without a hash carries the document through the join even where nothing matches
    marker = F.array(F.struct(F.lit(-1).alias("at"), F.lit(None).cast("long").alias("gram")))
    rolled = texts.select("id", "text_hash", F.size("words").cast("long").alias("n_words"), F.inline(F.concat(marker, grams)))

    known = phrase_grams(docs.sparkSession, phrases, notices)
    hits = rolled.join(F.broadcast(known), "gram", "left").filter("at < 0 OR phrase IS NOT NULL")
    one_text = ["id", "text_hash", "n_words"]
    diagonals = hits.groupBy(*one_text, "phrase", "label", "exact", "n_grams", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places")
    )
    along = Window.partitionBy("id", "text_hash", "phrase").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > max_shift, F.lit(True))
    spans = (
        diagonals.withColumn("span", F.sum(F.when(apart, 1).otherwise(0)).over(along))
        .groupBy(*one_text, "phrase", "label", "exact", "n_grams", "span")
        .agg(F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"))
        .withColumn("coverage", F.col("votes") / F.col("n_grams"))
    )
    whole = F.col("exact") & (F.col("coverage") == 1)
    found = whole | (~F.col("exact") & (F.col("coverage") >= min_coverage))
    labels = lambda which: F.array_sort(F.collect_set(F.when(which, F.col("label"))))
    return spans.groupBy(*one_text).agg(
        F.count(F.when(whole, 1)).alias("n_exact"),
        F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        labels(whole).alias("exact_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"),
    ).drop("text_hash").withColumnRenamed("id", id_col)
