"""Score texts by a hidden Markov language model trained on the corpus itself.

A latent state (in practice a language or a register) moves from token to token
and emits word classes: each frequent word is a class of its own, all others
share classes by their last letters. Within its class a word is as likely as
its count says. Baum-Welch training runs over the training texts in growing
portions with an update after each, and at last over all of them, so that every
text counts in the final model; every task returns expected counts
of a fixed size, which are added up in a tree. The likelihood of a text is
exact: the forward recursion runs over all its tokens, in stretches whose
transition products are then chained.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwise.llm.shared import merged, saved
from stackwise.llm.texts import IS_SPACE, Texts, blocks, signed

STATES = 8
TAIL_CLASSES = 4096
#: Words that hold at least one part in so many of all tokens: classes of their own, and counts that every task knows.
OWN_CLASS, WELL_KNOWN = 4096, 1 << 20
STRETCH = 128
#: The end of a text counts as a token.
END = np.uint64(0x5EED0E0D5EED0E0D)
#: Sixteenths of the training texts for each update.
PORTIONS = ((0, 1), (1, 2), (2, 4), (4, 8), (8, 16), (0, 16))


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and tail class of every token, with an end after each text, and tokens per text."""
    starts, ends, counts = texts.runs(~IS_SPACE)
    at = np.arange(len(starts)) + np.repeat(np.arange(len(texts)), counts)
    words = np.full(len(starts) + len(texts), END, np.uint64)
    words[at] = texts.fingerprints(starts, ends, lower=True)
    tails = np.zeros(len(words), np.int64)
    tails[at] = texts.fingerprints(np.maximum(starts, ends - 3), ends, lower=True) >> np.uint64(52)
    return words, tails, counts + 1


def count_words(texts: DataFrame) -> DataFrame:
    """One row for each different token: ``token``, ``tail`` and its number ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def reduced() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            words, tails, sizes = (np.concatenate(x) for x in zip(*held))
            distinct, first, of = np.unique(words, return_index=True, return_inverse=True)
            return distinct, tails[first], np.bincount(of, sizes).astype(np.int64)

        def rows(part: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([signed(part[0]), pa.array(part[1]), pa.array(part[2])], ["token", "tail", "n"])

        for _, block in blocks(batches, "text"):
            words, tails, _ = tokens(block)
            distinct, first, sizes = np.unique(words, return_index=True, return_counts=True)
            held.append((distinct, tails[first], sizes))
            if sum(len(x) for x, _, _ in held) > 2_000_000:
                held = [reduced()]
                if len(held[0][0]) > 1_000_000:
                    yield rows(held.pop())
        if held:
            yield rows(reduced())

    partial = texts.select("text").mapInArrow(count, "token long, tail long, n long")
    return partial.groupBy("token").agg(F.max("tail").alias("tail"), F.sum("n").alias("n"))


@dataclass
class Words:
    """What every task knows of the words: the frequent ones, and sums by class."""

    total: int
    distinct: int
    known: np.ndarray  # sorted fingerprints
    counts: np.ndarray
    own_class: np.ndarray  # class of each known word, or -1
    class_mass: np.ndarray  # of each class, its tokens plus one for each of its words, plus one

    @classmethod
    def of(cls, counted: DataFrame) -> Words:
        total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        # by these shares the rows fetched here number 2**20 and 4,096 at most
        frequent = counted.filter(F.col("n") * WELL_KNOWN >= total).select("token", "n").toArrow()
        known = frequent.column("token").to_numpy().view(np.uint64)
        order = np.argsort(known)
        counts = frequent.column("n").to_numpy()[order]
        own = counts * OWN_CLASS >= total
        own_class = np.where(own, TAIL_CLASSES + np.cumsum(own) - 1, -1)
        mass = np.ones(TAIL_CLASSES + OWN_CLASS)
        mass[own_class[own]] = counts[own] + 1
        for tail, size in counted.filter(F.col("n") * OWN_CLASS < total).groupBy("tail").agg(F.sum(F.col("n") + 1)).toLocalIterator():
            mass[tail] += size
        return cls(total, distinct, known[order], counts, own_class, mass)

    def look_up(self, words: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each token; count -1 if it isn't among the frequent ones."""
        if not len(self.known):
            return tails, np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        found = self.known[at] == words
        own = np.where(found, self.own_class[at], -1)
        return np.where(own >= 0, own, tails), np.where(found, self.counts[at], -1)


@dataclass
class Markov:
    start: np.ndarray  # of the state before a text
    move: np.ndarray
    emit: np.ndarray  # class by state

    @classmethod
    def first(cls, mass: np.ndarray) -> Markov:
        """States that stay mostly as they are and differ by chance."""
        random = np.random.default_rng(3)
        emit = mass[:, None] * np.exp(random.normal(0, 1, (len(mass), STATES)))
        move = np.full((STATES, STATES), 0.02 / (STATES - 1)) + np.eye(STATES) * (0.98 - 0.02 / (STATES - 1))
        return cls(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0))

    @classmethod
    def learned(cls, moves: np.ndarray, emits: np.ndarray, mass: np.ndarray) -> Markov:
        """The most likely model for expected counts, smoothed by the classes' overall shares."""
        emits = emits + 20 * (mass / mass.sum())[:, None]
        moves = moves + 0.1
        visits = moves.sum(axis=1)
        return cls(visits / visits.sum(), moves / visits[:, None], emits / emits.sum(axis=0))


def _stretches(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut sequences into stretches: start, length (falling), sequence and number of each."""
    parts = -(-lengths // STRETCH)
    of = np.repeat(np.arange(len(lengths)), parts)
    number = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = (np.cumsum(lengths) - lengths)[of] + number * STRETCH
    size = np.minimum(lengths[of] - number * STRETCH, STRETCH)
    order = np.argsort(-size, kind="stable")
    return start[order], size[order], of[order], number[order]


def expected_counts(model: Markov, classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected moves between states and emissions of classes (forward-backward over stretches)."""
    start, size, _, _ = _stretches(lengths)
    move, emit = model.move.astype(np.float32), model.emit.astype(np.float32)
    active = np.searchsorted(-size, -np.arange(size[0]), "left")  # stretches longer than each step
    forward, emitted = [], []
    state = np.tile(model.start.astype(np.float32), (len(size), 1))
    for step, n in enumerate(active):
        before = state[:n]
        seen = emit[classes[start[:n] + step]]
        state = (before @ move) * seen
        scale = state.sum(axis=1, keepdims=True)
        state /= scale
        forward.append((before, state))
        emitted.append(seen / scale)
    moves = np.zeros_like(move)
    posterior = np.empty((len(classes), STATES), np.float32)
    after = np.ones((0, STATES), np.float32)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        backward = np.ones((n, STATES), np.float32)
        backward[: len(after)] = after
        before, state = forward[step]
        posterior[start[:n] + step] = state * backward
        weighted = emitted[step] * backward
        moves += before.T @ weighted
        after = weighted @ move.T
    emits = np.stack([np.bincount(classes, posterior[:, k], len(emit)) for k in range(STATES)], axis=1)
    return moves * move, emits


def log_likelihoods(model: Markov, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of each whole sequence of classes."""
    start, size, of, number = _stretches(lengths)
    move, emit = model.move.astype(np.float32), model.emit.astype(np.float32)
    products = np.tile(np.eye(STATES, dtype=np.float32), (len(size), 1, 1))
    logs = np.zeros(len(size))
    for step, n in enumerate(np.searchsorted(-size, -np.arange(size[0]), "left")):
        part = (products[:n].reshape(-1, STATES) @ move).reshape(n, STATES, STATES)
        part *= emit[classes[start[:n] + step]][:, None, :]
        scale = part.max(axis=(1, 2))
        products[:n] = part / scale[:, None, None]
        logs[:n] += np.log(scale)
    result = np.bincount(of, logs, len(lengths))
    state = np.tile(model.start, (len(lengths), 1))
    in_turn = np.argsort(number, kind="stable")
    for part in np.split(in_turn, np.cumsum(np.bincount(number))[:-1]):
        reached = np.einsum("ni,nij->nj", state[of[part]], products[part])
        scale = reached.sum(axis=1)
        result[of[part]] += np.log(scale)
        state[of[part]] = reached / scale[:, None]
    return result


def train(texts: DataFrame, words: Words) -> Markov:
    """Baum-Welch training over ``texts`` (columns id, text): once in portions, then once over all."""
    context = texts.sparkSession.sparkContext
    known = context.broadcast(words)
    model = Markov.first(words.class_mass)
    portion = F.pmod(F.xxhash64("id", F.lit("portion")), F.lit(16))

    def add(left: bytes, right: bytes) -> bytes:
        return zlib.compress((np.frombuffer(zlib.decompress(left)) + np.frombuffer(zlib.decompress(right))).tobytes(), 1)

    for low, high in PORTIONS:
        now = context.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            moves, emits = np.zeros((STATES, STATES)), np.zeros((len(known.value.class_mass), STATES))
            for _, block in blocks(batches, "text"):
                found, tails, lengths = tokens(block)
                more = expected_counts(now.value, known.value.look_up(found, tails)[0], lengths)
                moves += more[0]
                emits += more[1]
            counts = np.concatenate((moves.ravel(), emits.ravel())).astype(np.float32).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(counts.tobytes(), 1)], pa.binary())], ["part"])

        part = texts.filter((portion >= low) & (portion < high)).select("text")
        counts = merged(part.mapInArrow(expect, "part binary"), add)
        sums = np.frombuffer(zlib.decompress(counts)) if counts else np.zeros(0)
        if sums.any():
            model = Markov.learned(sums[: STATES**2].reshape(STATES, STATES), sums[STATES**2 :].reshape(-1, STATES), words.class_mass)
    return model


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text under a unigram model and the hidden Markov model.

    Both learn from the rows where ``learns`` holds. Tokens are runs of characters
    other than white space, A-Z in lower case, then one end. Returns, for each row,
    the id with ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens``, ``base_score`` (counts plus one over all tokens plus distinct ones
    plus one) and ``score``. A null or empty text is an end alone. Repeated rows are
    scored one by one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), learns.alias("learns"))
    training = texts.filter("learns")
    counted = saved(count_words(training), "word-counts")
    words = Words.of(counted)
    model = train(training, words)
    shared = docs.sparkSession.sparkContext.broadcast((words, model))
    names = ["row", "id", "token", "n", "n_tokens", "n_known", "log_counts", "log_model"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value
        next_row = TaskContext.get().partitionId() << 40
        for batch, block in blocks(batches, "text"):
            found, tails, lengths = tokens(block)
            classes, counts = words.look_up(found, tails)
            of_text = np.repeat(np.arange(len(block)), lengths)
            sums = lambda values: np.bincount(of_text, values, len(block))
            log_model = log_likelihoods(model, classes, lengths) / np.log(10) - sums(np.log10(words.class_mass)[classes])
            rows = next_row + np.arange(len(block))
            next_row += len(block)
            n, none = len(block), lambda size, kind: pa.nulls(size, kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), batch.column("id"), none(n, pa.int64()), none(n, pa.int64()), pa.array(lengths), pa.array(sums(counts >= 0).astype(np.int64)), pa.array(sums(np.log10(np.maximum(counts, 0) + 1.0))), pa.array(log_model)], names,
            )
            # counts of rarer words are looked up in a join
            rare = np.flatnonzero(counts < 0)
            order = rare[np.lexsort((found[rare], of_text[rare]))]
            first = np.flatnonzero(np.concatenate((np.ones(min(1, len(order)), bool), (found[order][1:] != found[order][:-1]) | (of_text[order][1:] != of_text[order][:-1]))))
            times, at = np.diff(np.append(first, len(order))), order[first]
            size = len(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[of_text[at]]), none(size, batch.column("id").type), signed(found[at]), pa.array(times), *(none(size, kind) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names,
            )

    kinds = [T.LongType(), docs.schema[id_col].dataType, *[T.LongType()] * 4, T.DoubleType(), T.DoubleType()]
    scored = saved(texts.select("id", "text").mapInArrow(score, T.StructType([T.StructField(*field) for field in zip(names, kinds)])), "text-scores")
    rarer = counted.filter(F.col("n") * WELL_KNOWN < words.total).select("token", F.col("n").alias("count"))
    rare = (
        scored.filter("token IS NOT NULL").select("row", "token", "n").join(rarer, "token").groupBy("row")
        .agg(F.sum("n").alias("rare_known"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("rare_logs"))
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.filter("token IS NULL").drop("token", "n").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(words.total + words.distinct + 1))).alias("base_score"),
        (log_counts + F.col("log_model")).alias("score"),
    )
