"""Remove every passage of a given length that also stands anywhere else, byte for byte.

This is a radix sort of all suffixes that looks no deeper than the length of
the passage. Its digits are fingerprints, most significant first:

1. The marker: of the half-length pieces inside a window, the one with the
   smallest fingerprint (the first of equals). Equal windows have equal markers
   at equal offsets, and neighbouring windows mostly share one, so a text falls
   into few stretches of windows that are marked by the same piece.
   Stretches whose marker no other has hold no repeated window and are done.
2. The whole stretch. Where two stretches are equal, all their windows repeat.
3. The window itself, only for stretches that share a marker with a different
   stretch, and of equal stretches only for one. Equal neighbours in sorted
   order are exactly the repeated windows that were still open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwise.llm.shared import Steps, join_facts
from stackwise.llm.texts import Texts, blocks, signed


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, by doubling."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def stretches(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first and last window start (in ``texts.data``) and marker of each stretch."""
    none = np.zeros(0, np.int64)
    if len(texts.data) < length:
        return none, none, none, none.view(np.uint64)
    half = length // 2
    at = np.arange(len(texts.data) - half + 1)
    pieces = texts.fingerprints(at, at + half)
    # order by the upper half of the fingerprint, then by place: equal windows choose the same piece
    places = (pieces & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    least = _sliding_least(places, length - half + 1)
    sizes = texts.ends - texts.starts
    # a window that would run over the end of its text is none
    fits = np.zeros(len(texts.data) + 1, np.int8)
    long = sizes >= length
    fits[texts.starts[long]] += 1
    fits[texts.ends[long] - length + 1] -= 1
    fits = np.cumsum(fits[:-1], dtype=np.int8)[: len(least)].astype(bool)
    change = np.concatenate(([True], (least[1:] != least[:-1]) | (fits[1:] != fits[:-1])))
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(least)) - 1
    first, last = first[fits[first]], last[fits[first]]
    return np.searchsorted(texts.starts, first, "right") - 1, first, last, pieces[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, in order of their window, that have a neighbour with the same one."""
    held: pa.RecordBatch | None = None  # the last row so far; its next neighbour is still to come
    held_matches = False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.concat_batches([held, batch]) if held is not None else batch
        windows = rows.column("window").to_numpy()
        same = windows[1:] == windows[:-1]
        matches = np.append(same, False)
        matches[1:] |= same
        matches[0] |= held is not None and held_matches
        held, held_matches = rows.slice(len(windows) - 1), bool(matches[-1])
        yield _open_places(rows.slice(0, len(windows) - 1), matches[:-1])
    if held is not None:
        yield _open_places(held, np.array([held_matches]))


def _open_places(rows: pa.RecordBatch, matches: np.ndarray) -> pa.RecordBatch:
    wanted = rows.filter(pa.array(matches & rows.column("is_open").to_numpy(zero_copy_only=False)))
    return wanted.select(["id", "first"])


def _cut(text: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of runs that were cut out."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((span["first"], span["last"]) for span in spans):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Remove each byte inside a string of ``length`` bytes that starts at another place too.

    Overlapping places count, in one document or across documents, and all
    copies go. Returns the id with ``kept`` (the remaining bytes as binary:
    cuts may fall inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``
    (runs of removed bytes). A null text is empty. Ids must be unique; rows that
    share an id count as copies of one text, and rows without an id keep
    everything and are compared with none.
    """
    kind = docs.schema[id_col].dataType
    steps = Steps(docs.sparkSession)
    texts_by_id = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    span = [T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text", 1 << 20):
            of_text, first, last, markers = stretches(texts, length)
            whole = texts.fingerprints(first, last + length)
            shift = texts.starts[of_text]
            columns = [batch.column("id").take(pa.array(of_text)), pa.array((first - shift).astype(np.int32)), pa.array((last - shift).astype(np.int32)), signed(markers), signed(whole)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "first", "last", "marker", "stretch"])

    marked = T.StructType([T.StructField("id", kind), *span, T.StructField("marker", T.LongType()), T.StructField("stretch", T.LongType())])
    parts = steps.save(texts_by_id.filter("id IS NOT NULL").mapInArrow(mark, marked), "stretches")

    place = F.struct("id", "first")
    repeated = steps.save(parts.groupBy("marker").agg(F.count("*").alias("n_rows")).filter("n_rows > 1"), "repeated-markers")
    candidates = steps.save(join_facts(parts, repeated, "marker", "n_rows").drop("n_rows"), "marked-alike")
    steps.drop("stretches", "repeated-markers")
    kinds = steps.save(candidates.groupBy("marker", "stretch").agg(F.count("*").alias("n_equal"), F.min(place).alias("keeper")), "stretch-kinds")
    numbers = steps.save(kinds.groupBy("marker").agg(F.count("*").alias("n_kinds")), "marker-kinds")
    facts = steps.save(join_facts(kinds, numbers, "marker", "n_kinds").drop("marker"), "stretch-facts")
    steps.drop("stretch-kinds", "marker-kinds")
    shared = steps.save(join_facts(candidates.drop("marker"), facts, "stretch", "n_equal").withColumn("place", place), "shared-stretches")
    steps.drop("marked-alike", "stretch-facts")

    to_split = shared.filter("n_kinds > 1 AND (n_equal = 1 OR place = keeper)")
    by_text = to_split.groupBy("id").agg(F.collect_list(F.struct("first", "last", (F.col("n_equal") == 1).alias("is_open"))).alias("parts"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text", 1 << 20):
            flat = batch.column("parts").flatten()
            of_text = np.repeat(np.arange(len(texts)), batch.column("parts").value_lengths().to_numpy())
            first, last = flat.field("first").to_numpy(), flat.field("last").to_numpy()
            sizes = last - first + 1
            row = np.repeat(np.arange(len(first)), sizes)
            within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            start = first[row] + within
            at = start + texts.starts[of_text[row]]
            columns = [signed(texts.fingerprints(at, at + length)), batch.column("id").take(pa.array(of_text[row])), pa.array(start.astype(np.int32)), flat.field("is_open").take(pa.array(row))]
            yield pa.RecordBatch.from_arrays(columns, ["window", "id", "first", "is_open"])

    windows = T.StructType([T.StructField("window", T.LongType()), T.StructField("id", kind), span[0], T.StructField("is_open", T.BooleanType())])
    split_texts = texts_by_id.join(by_text, "id").mapInArrow(split, windows)
    single = split_texts.repartition("window").sortWithinPartitions("window").mapInArrow(_repeated, T.StructType([T.StructField("id", kind), span[0]]))
    whole = shared.filter("n_equal > 1").select("id", "first", (F.col("last") + length).alias("last"))
    spans = whole.unionByName(single.withColumn("last", F.col("first") + length)).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            results = [_cut(text, found) if found else (text, 0) for text, found in zip(raw, batch.column("spans").to_pylist())]
            kept, runs = [text for text, _ in results], [n for _, n in results]
            sizes = np.array([len(text) for text in raw], np.int64)
            removed = sizes - np.array([len(text) for text in kept], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), pa.array(sizes), pa.array(removed), pa.array(runs, pa.int64())], [id_col, "kept", "n_bytes", "n_removed", "n_spans"])

    out = T.StructType([T.StructField(id_col, kind), T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    return texts_by_id.join(spans, "id", "left").mapInArrow(cut, out)
