"""Pack tokenised documents into training sequences of one length.

Each task keeps a fixed number of open sequences. What is left of a document
after its whole sequences goes to the open one that it fills best. Where none has
room for it, the fullest takes as much as it can hold and is done, and an
empty one takes its place. Open sequences left by all tasks are packed again by
fewer tasks; the last one closes them, and cuts what doesn't fill a sequence
into powers of two. So no sequence needs padding.
"""

from __future__ import annotations

import base64
import bisect
import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stackwise.llm.shared import saved

#: How byte-level vocabularies of the GPT-2 family split a text before they join its bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Open sequences of a task, and tasks whose open sequences one task packs on.
OPEN, FAN_IN = 32, 32
#: Bytes of token ids that a task returns at a time.
BATCH_BYTES = 8 << 20


@dataclass
class Piece:
    """Consecutive token ids of one document, from its token number ``start`` on."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return replace(self, ids=self.ids[:length]), replace(self, start=self.start + length, ids=self.ids[length:])


@dataclass(order=True)
class Sequence:
    room: int
    number: int
    pieces: list[Piece] = field(default_factory=list, compare=False)


class Packer:
    """The open sequences of one task."""

    def __init__(self, size: int, n_open: int):
        self.size = size
        self.open = [Sequence(size, i) for i in range(n_open)]  # the fullest first
        self._next = n_open

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the sequences that it completes."""
        while len(piece.ids) >= self.size:
            whole, piece = piece.cut(self.size)
            yield [whole]
        piece = replace(piece, ids=piece.ids.copy())  # an open sequence must not hold the whole document
        while len(piece.ids):
            at = bisect.bisect_left(self.open, len(piece.ids), key=lambda s: s.room)
            best = self.open.pop(at if at < len(self.open) else 0)
            part, piece = piece.cut(best.room)
            best.pieces.append(part)
            best.room -= len(part.ids)
            if not best.room:
                yield best.pieces
                best = Sequence(self.size, self._next)
                self._next += 1
            bisect.insort(self.open, best)

    def close(self) -> Iterator[list[Piece]]:
        """Pack what the open sequences hold into whole ones and one of each power of two that remains."""
        pieces = [piece for sequence in self.open for piece in sequence.pieces]
        left = sum(len(piece.ids) for piece in pieces)
        sequence, room = [], 0
        for piece in pieces:
            while len(piece.ids):
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                part, piece = piece.cut(room)
                sequence.append(part)
                room -= len(part.ids)
                left -= len(part.ids)
                if not room:
                    yield sequence
                    sequence = []


@functools.lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})


def _schema(id_type: T.DataType) -> T.StructType:
    longs = [T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    return T.StructType([T.StructField("id", id_type), *longs, T.StructField("ids", T.BinaryType())])


def _rows(sequences: Iterable[tuple[int | None, list[Piece]]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of pieces, each with its sequence and its place there."""
    rows, n_bytes = [], 0
    for number, pieces in sequences:
        offset = 0
        for piece in pieces:
            rows.append((piece.doc, piece.start, len(piece.ids), piece.doc_tokens, number, offset, piece.ids.astype("<u4").tobytes()))
            offset += len(piece.ids)
            n_bytes += 4 * len(piece.ids)
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _packed(pieces: Iterable[Piece], level: int, size: int, n_open: int, last: bool) -> Iterator[tuple[int | None, list[Piece]]]:
    """Numbered sequences of one task, then its open ones without a number unless it is the last task."""
    packer = Packer(size, n_open)
    # unique over all tasks of all levels, and the same when a task runs again
    number = (level << 56) + (TaskContext.get().partitionId() << 32)
    for piece in pieces:
        for done in packer.add(piece):
            yield number, done
            number += 1
    if last:
        for done in packer.close():
            yield number, done
            number += 1
    else:
        yield from ((None, sequence.pieces) for sequence in packer.open if sequence.pieces)


def pack_texts(docs: DataFrame, ranks: bytes, size: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", n_open: int = OPEN) -> DataFrame:
    """Cut the token ids of all texts into pieces and lay these end to end in sequences of ``size`` ids.

    ``ranks`` is the content of a byte-level vocabulary file with a token and its
    id on each line. Each text is followed by ``end_id``; a null text is empty.
    Returns one row per piece: the document's id, ``start`` (ids of the document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and
    ``ids`` as little-endian 32-bit numbers. All but at most one sequence of each
    power of two hold ``size`` ids. Rows with equal or null ids are documents of
    their own, and other columns play no part. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = _schema(texts.schema["id"].dataType)
    arrow = to_arrow_schema(schema)

    def tokenised(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoding = _encoding(shared.value)
        for batch in batches:
            for doc, text in zip(batch.column("id"), batch.column("text")):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", disallowed_special=()), np.uint32(end_id)).astype(np.uint32)
                yield Piece(doc.as_py(), 0, ids, len(ids))

    def left_over(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for row in batch.to_pylist():
                yield Piece(row["id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"])

    tasks = texts.rdd.getNumPartitions()
    packed = saved(texts.mapInArrow(lambda batches: _rows(_packed(tokenised(batches), 0, size, n_open, False), arrow), schema), "packed")
    done, level, last = packed.filter("sequence_id IS NOT NULL"), 0, False
    while not last:
        tasks, level = max(1, -(-tasks // FAN_IN)), level + 1
        last = tasks == 1
        rest = packed.filter("sequence_id IS NULL").repartition(tasks).sortWithinPartitions("id", "start", "ids")
        pack = functools.partial(_packed, level=level, size=size, n_open=n_open, last=last)
        packed = saved(rest.mapInArrow(lambda batches, pack=pack: _rows(pack(left_over(batches)), arrow), schema), "packed")
        done = done.unionByName(packed.filter("sequence_id IS NOT NULL"))
    return done.withColumnRenamed("id", id_col)
