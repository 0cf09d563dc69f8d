"""A toxicity classifier: FTRL-proximal logistic regression over hashed word features.

Features are single words, word beginnings (which catch inflected and
compounded forms), neighbouring pairs and pairs with one word between them. A
document has a feature or not; how often does not matter. Each weight has its
own learning rate, and the L1 penalty keeps all but a few thousand at zero, so
the model is a small list that every task can hold.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwise.llm.texts import IS_WORD, Texts, blocks, mix

FEATURE_BITS = 22
CONSTANT = 1 << FEATURE_BITS  # stands for the constant term, after all features
BEGINNINGS = (4, 5)


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a block of texts and the text that each comes from."""
    starts, ends, counts = texts.runs(IS_WORD)
    of_text = np.repeat(np.arange(len(texts)), counts)
    words = texts.fingerprints(starts, ends, lower=True)
    kinds = [(of_text, words)]
    for kind, size in enumerate(BEGINNINGS, 2):
        longer = np.flatnonzero(ends - starts > size)
        begun = texts.fingerprints(starts[longer], starts[longer] + size, lower=True)
        kinds.append((of_text[longer], begun * np.uint64(2 * kind + 1)))
    for gap in (1, 2):
        together = np.flatnonzero(of_text[:-gap] == of_text[gap:])
        kinds.append((of_text[together], mix(words[together] * np.uint64(2 * gap + 15) + words[together + gap])))
    shift = np.uint64(64 - FEATURE_BITS)
    return np.concatenate([values >> shift for _, values in kinds]).astype(np.int64), np.concatenate([texts for texts, _ in kinds])


class Ftrl:
    """Follow-the-regularised-leader with per-coordinate rates and elastic-net penalties."""

    def __init__(self, n_features: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 3.0, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(n_features + 1)  # the last coordinate is the constant term
        self.n = np.zeros_like(self.z)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        l1 = np.where(at == len(self.z) - 1, 0.0, self.l1)
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) <= l1, 0.0, shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * weights
        self.n[at] = n + error * error

    def model(self) -> tuple[float, np.ndarray, np.ndarray]:
        """The constant term, and numbers and weights of the features that matter."""
        at = np.flatnonzero(np.abs(self.z[:-1]) > self.l1)
        return float(self.weights(np.array([len(self.z) - 1]))[0]), at, self.weights(at).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = 12_000, max_bytes: int = 64 << 20, passes: int = 5, min_texts: int = 3) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the classifier on at most ``max_rows`` labelled documents, drawn by a hash of their ids.

    ``labels`` holds the ids and 0/1 labels to learn from; rows with a null id or
    label are left out. The one learning task stops reading once it has
    ``max_bytes`` of text, so it stays small whatever the number and length of the
    texts. Features of fewer than ``min_texts`` texts are ignored. Without
    labelled documents no text counts as toxic. Other columns play no part.
    """
    chosen = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).dropna().dropDuplicates(["_id"])
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("text", F.col("_label").alias("label"), F.xxhash64("_id").alias("turn"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per block, the features of its texts one after another. Each text ends with the
        # constant term, so a few large arrays hold everything and go back to the system at the end.
        seen: list[np.ndarray] = []
        labels_seen: list[list[int]] = []
        texts_with = np.zeros(CONSTANT + 1, np.uint16)  # counts up to max_rows
        n_bytes = 0
        for batch, texts in blocks(batches, "text"):
            numbers, of_text = features(texts)
            constants = (np.arange(len(texts)) << FEATURE_BITS + 1) | CONSTANT
            distinct = np.unique(np.append((of_text << FEATURE_BITS + 1) | numbers, constants))
            seen.append((distinct & (2 * CONSTANT - 1)).astype(np.int32))
            np.add.at(texts_with, seen[-1], 1)
            labels_seen.append(batch.column("label").to_pylist())
            n_bytes += len(texts.data)
            if n_bytes >= max_bytes:
                break
        # only features of enough texts get a coordinate
        texts_with[CONSTANT] = min_texts
        known = np.flatnonzero(texts_with >= min_texts)
        place = np.full(CONSTANT + 1, -1, np.int32)
        place[known] = np.arange(len(known))
        for i, numbers in enumerate(seen):
            at = place[numbers]
            seen[i] = at[at >= 0]
        del texts_with, place
        ftrl = Ftrl(len(known) - 1)
        for _ in range(passes):
            for places, block_labels in zip(seen, labels_seen):
                start = 0
                for end, label in zip(np.flatnonzero(places == len(known) - 1) + 1, block_labels):
                    ftrl.learn(places[start:end], label)
                    start = end
        constant, at, weights = ftrl.model()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((constant, known[at], weights))], pa.binary())], ["model"])

    row = rows.repartition(1).sortWithinPartitions("turn", "text").mapInArrow(learn, "model binary").first() if not chosen.isEmpty() else None
    return pickle.loads(row[0]) if row else (-np.inf, np.zeros(0, np.int64), np.zeros(0, np.float32))


def score(docs: DataFrame, model: tuple[float, np.ndarray, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic.

    All columns of ``docs`` stay; an input column ``score`` is replaced. Null
    and empty texts get the score of a text without features.
    """
    docs = docs.drop("score")
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        constant, at, weights = shared.value
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[at] = weights
        for batch, texts in blocks(batches, text_col):
            numbers, of_text = features(texts)
            hits = np.flatnonzero(table[numbers])
            distinct = np.unique((of_text[hits] << FEATURE_BITS) | numbers[hits])
            sums = np.bincount(distinct >> FEATURE_BITS, table[distinct & ((1 << FEATURE_BITS) - 1)], len(texts))
            scores = 1 / (1 + np.exp(-np.clip(sums + constant, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*names, "score"])

    return docs.mapInArrow(judge, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
