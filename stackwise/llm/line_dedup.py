"""Keep each long line only in the first document that holds it.

Two Bloom filters find the suspects: the first remembers lines seen once, the
second lines that were already in the first. Filters of separate tasks merge
without another look at the texts, since a line that two tasks have seen once
has all its bits in both. Only lines in the second filter are shuffled, to
confirm by a 128-bit digest that they repeat and to choose the document that
keeps them. Filters have a fixed size: when a very large corpus fills them,
more lines are shuffled and the result stays the same.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwise.llm.shared import join_facts, merged, saved
from stackwise.llm.texts import IS_SPACE, Texts, blocks

SPACES = b" \t\n\x0b\x0c\r"


class SeenLines:
    """Bloom filters of the values seen in one document and in more than one."""

    HASHES = 3

    def __init__(self, bits: int, packed: bytes | None = None):
        self.bits = bits
        raw = zlib.decompress(packed) if packed else bytes(bits // 4)
        self.once, self.more = np.frombuffer(bytearray(raw), np.uint8).reshape(2, -1)

    def _places(self, values: np.ndarray) -> np.ndarray:
        step = (values >> np.uint64(32)) | np.uint64(1)
        return np.stack([(values + np.uint64(i) * step) % np.uint64(self.bits) for i in range(self.HASHES)])

    def _in(self, which: np.ndarray, values: np.ndarray) -> np.ndarray:
        places = self._places(values)
        return np.all((which[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1, axis=0)

    def _put(self, which: np.ndarray, values: np.ndarray) -> None:
        places = self._places(values).ravel()
        np.bitwise_or.at(which, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))

    def add(self, values: np.ndarray, texts: np.ndarray) -> None:
        """Add each text's values; a value that one text repeats counts once."""
        pairs = np.unique(np.stack([values, texts.astype(np.uint64)]), axis=1)[0] if len(values) else values
        distinct, counts = np.unique(pairs, return_counts=True)
        self._put(self.more, distinct[(counts > 1) | self._in(self.once, distinct)])
        self._put(self.once, distinct)

    def repeats(self, values: np.ndarray) -> np.ndarray:
        return self._in(self.more, values)

    def packed(self) -> bytes:
        return zlib.compress(self.once.tobytes() + self.more.tobytes(), 1)

    @classmethod
    def both(cls, bits: int, left: bytes, right: bytes) -> bytes:
        a, b = cls(bits, left), cls(bits, right)
        a.more |= b.more | (a.once & b.once)
        a.once |= b.once
        return a.packed()


def _keys(texts: Texts, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, end and fingerprint of each line's key that is long enough."""
    ends = np.flatnonzero(texts.data == 0x0A)
    starts = np.concatenate(([0], ends[:-1] + 1))
    solid = np.flatnonzero(~IS_SPACE[texts.data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = np.flatnonzero(last > first)
    starts, ends = solid[first[filled]], solid[last[filled] - 1] + 1
    chars = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    enough = chars[ends] - chars[starts] >= min_chars
    starts, ends = starts[enough], ends[enough]
    of_text = np.searchsorted(texts.starts, starts, "right") - 1
    return of_text, starts, ends, texts.fingerprints(starts, ends, lower=True)


def _digest(line: bytes) -> bytes:
    return hashlib.md5(line.strip(SPACES).lower(), usedforsecurity=False).digest()


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, filter_bits: int = 1 << 26
) -> DataFrame:
    """Drop every line whose key is found in a document with a smaller id.

    A line's key is the line without white space at its ends and with A-Z in
    lower case; keys under ``min_chars`` characters are never dropped. A line
    that its first document repeats stays there each time.

    Returns all columns of ``docs`` with the kept text, and ``n_lines`` and
    ``n_dropped`` (input columns of these names are replaced). A null text
    becomes an empty one, of one empty line. Rows that share an id are one
    document; a row without an id neither loses lines nor takes them from others.
    """
    docs = docs.drop("n_lines", "n_dropped")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenLines(filter_bits)
        for _, texts in blocks(batches, "text"):
            of_text, _, _, values = _keys(texts, min_chars)
            seen.add(values, of_text)
        yield pa.RecordBatch.from_arrays([pa.array([seen.packed()], pa.binary())], ["part"])

    texts_by_id = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    repeats = merged(
        texts_by_id.select("text").mapInArrow(build, "part binary"), lambda a, b: SeenLines.both(filter_bits, a, b)
    )
    shared = docs.sparkSession.sparkContext.broadcast(repeats)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenLines(filter_bits, shared.value)
        for batch, texts in blocks(batches, "text"):
            of_text, starts, ends, values = _keys(texts, min_chars)
            hits = np.flatnonzero(seen.repeats(values))
            data = texts.data.tobytes()
            digests = [_digest(data[a:b]) for a, b in zip(starts[hits].tolist(), ends[hits].tolist())]
            ids = batch.column("id").take(pa.array(of_text[hits]))
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), ids], ["line", "id"])

    schema = T.StructType([T.StructField("line", T.BinaryType()), T.StructField("id", docs.schema[id_col].dataType)])
    lines = saved(texts_by_id.mapInArrow(suspects, schema), "suspected-lines")
    owners = saved(
        lines.groupBy("line")
        .agg(F.min("id").alias("owner"), F.max("id").alias("_last"), F.count("*").alias("n_rows"))
        .filter("owner < _last")
        .drop("_last"),
        "line-owners",
    )
    digest_of = lines.withColumn("key", F.xxhash64("line"))
    facts = owners.withColumn("key", F.xxhash64("line")).withColumnRenamed("line", "owned")
    lost = (
        join_facts(digest_of, facts, "key", "n_rows")
        .filter("line = owned AND id > owner")
        .groupBy("id")
        .agg(F.collect_set("line").alias("_lost"))
        .withColumnRenamed("id", "_lost_id")
    )

    names = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(text_col), "")
            n_lines = pc.add(pc.count_substring(texts, "\n").cast(pa.int64()), 1)
            dropped = np.zeros(batch.num_rows, np.int64)
            kept: dict[int, str] = {}
            for i in np.flatnonzero(batch.column("_lost").is_valid().to_numpy(zero_copy_only=False)).tolist():
                gone = set(batch.column("_lost")[i].as_py())
                all_lines = texts[i].as_py().encode().split(b"\n")
                left = [line for line in all_lines if _digest(line) not in gone]
                dropped[i] = len(all_lines) - len(left)
                kept[i] = b"\n".join(left).decode()
            if kept:
                changed = np.zeros(batch.num_rows, bool)
                changed[list(kept)] = True
                texts = pc.replace_with_mask(texts, pa.array(changed), pa.array(list(kept.values()), texts.type))
            columns = [texts if c == text_col else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, n_lines, pa.array(dropped)], [*names, "n_lines", "n_dropped"])

    out = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return docs.join(lost, F.col(id_col) == F.col("_lost_id"), "left").drop("_lost_id").mapInArrow(keep, out)
