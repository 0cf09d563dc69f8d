"""Find and remove passages of benchmark items in training texts.

A suffix automaton of all items, built over words, reads each text once and
knows at every word the longest passage ending there that some item contains.
Items are taken in blocks of bounded size, one automaton each, so that a
benchmark of any size fits a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwise.llm.texts import WORD_BYTES

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class ItemAutomaton:
    """Suffix automaton of several word sequences that reports windows of ``window`` words.

    An item shorter than that is one window of its own length.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # items by state: those with a full window ending there, and whole short items with their lengths
        self.full: dict[int, set[str]] = {}
        self.short: dict[int, set[tuple[int, str]]] = {}
        for item, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.step[state][word]
                if i + 1 >= window:
                    self.full.setdefault(self._suffix(state, window), set()).add(item)
            if len(words) < window:
                self.short.setdefault(self._suffix(state, len(words)), set()).add((len(words), item))
        self.least = min([window, *(n for found in self.short.values() for n, _ in found)])

    def _extend(self, last: int, word: bytes) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._new({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = state
            last = self.link[last]
        if last >= 0:
            target = self.step[last][word]
            longer = self.length[target] > self.length[last] + 1
            self.link[state] = self._split(last, word, target) if longer else target
        return state

    def _new(self, step: dict[bytes, int], length: int, link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, source: int, word: bytes, target: int) -> int:
        copy = self._new(dict(self.step[target]), self.length[source] + 1, self.link[target])
        self.link[target] = copy
        while source >= 0 and self.step[source].get(word) == target:
            self.step[source][word] = copy
            source = self.link[source]
        return copy

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _ends(self, state: int, matched: int) -> tuple[int, set[str]]:
        """The longest window that ends a match, and the items of all windows that do."""
        longest, items = 0, set()
        if matched >= self.window:
            longest, items = self.window, set(self.full[self._suffix(state, self.window)])
        while self.short and state > 0:
            for length, item in self.short.get(state, ()):
                if length <= matched:
                    longest = max(longest, length)
                    items.add(item)
            state = self.link[state]
        return longest, items

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges inside any window, and the items whose windows occur."""
        step, link, length, least = self.step, self.link, self.length, self.least
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for i, word in enumerate(words):
            after = step[state].get(word)
            if after is None:
                while state and after is None:
                    state = link[state]
                    after = step[state].get(word)
                matched = length[state]
                if after is None:
                    continue
            state = after
            matched += 1
            if matched >= least:
                longest, found = self._ends(state, matched)
                if longest:
                    items |= found
                    start = i + 1 - longest
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i + 1))
        return spans, items


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    raw = text.encode()
    words = [m.span() for m in WORD.finditer(raw)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at : words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def _item_blocks(items: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    for item, text in items.select(F.col(id_col).cast("string"), text_col).dropna().toLocalIterator():
        words = text.encode().translate(WORD_BYTES).split()
        if words:
            block.append((item, words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    max_coverage: float = 0.5,
    block_words: int = 200_000,
) -> DataFrame:
    """Cut passages of ``window`` or more consecutive benchmark words out of the texts.

    Words are runs of letters, digits and non-ASCII characters; case of A-Z does not
    count. An item of fewer words counts where it stands whole. Returns all
    columns of ``docs`` with the text cleaned, and: ``n_words``, ``n_hit`` (words
    inside passages), ``item_ids`` (sorted as text) and ``too_close`` (more than
    ``max_coverage`` of the words are hit; such a document is better dropped).
    Input columns of these names are replaced. A null text stays null and has no
    words. Items without id or words are left out; items that share an id are
    reported once.
    """
    added = {"n_words": T.LongType(), "n_hit": T.LongType(), "item_ids": T.ArrayType(T.StringType()), "too_close": T.BooleanType()}
    docs = docs.drop(*added)
    names = docs.columns
    context = docs.sparkSession.sparkContext
    schema = T.StructType([*docs.schema.fields, T.StructField("_spans", T.ArrayType(T.LongType())), T.StructField("_items", T.ArrayType(T.StringType()))])
    none = F.array().cast("array<long>"), F.array().cast("array<string>")
    found = docs.withColumns({"_spans": none[0], "_items": none[1]})
    for n, block in enumerate(_item_blocks(items, item_id_col, item_text_col, block_words)):
        automaton = context.broadcast(ItemAutomaton(block, window))

        def search(batches: Iterator[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            hits = automaton.value.hits
            for batch in batches:
                spans, found_items = batch.column("_spans").to_pylist(), batch.column("_items").to_pylist()
                for i, raw in enumerate(batch.column(text_col).cast(pa.binary())):
                    if raw.is_valid:
                        new_spans, new_items = hits(raw.as_py().translate(WORD_BYTES).split())
                        if new_spans:
                            spans[i] = [*spans[i], *(x for span in new_spans for x in span)]
                            found_items[i] = [*found_items[i], *new_items]
                columns = [*(batch.column(c) for c in names), pa.array(spans, pa.list_(pa.int64())), pa.array(found_items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, [*names, "_spans", "_items"])

        if n:
            found = found.checkpoint()  # one automaton at a time in a task's memory
        found = found.mapInArrow(search, schema)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            n_words = np.zeros(batch.num_rows, np.int64)
            n_hit = np.zeros(batch.num_rows, np.int64)
            for i, flat in enumerate(batch.column("_spans").to_pylist()):
                n_words[i] = len((texts[i] or "").encode().translate(WORD_BYTES).split())
                merged: list[tuple[int, int]] = []
                for start, end in sorted(zip(flat[::2], flat[1::2])):
                    if merged and start <= merged[-1][1]:
                        start, end = merged[-1][0], max(end, merged.pop()[1])
                    merged.append((start, end))
                if merged:
                    n_hit[i] = sum(end - start for start, end in merged)
                    texts[i] = _without(texts[i], merged)
            items_found = [sorted(set(found_items)) for found_items in batch.column("_items").to_pylist()]
            columns = [pa.array(texts, batch.column(c).type) if c == text_col else batch.column(c) for c in names]
            new = [pa.array(n_words), pa.array(n_hit), pa.array(items_found, pa.list_(pa.string())), pa.array(n_hit > max_coverage * n_words)]
            yield pa.RecordBatch.from_arrays([*columns, *new], [*names, *added])

    return found.mapInArrow(clean, T.StructType([*docs.schema.fields, *(T.StructField(k, v) for k, v in added.items())]))
