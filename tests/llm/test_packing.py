"""Packing gives back every token of every document, in full sequences."""

import collections
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from stackwise.llm.packing import pack_texts

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [[*e.ids, 1] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_every_token_lies_in_one_full_sequence(spark, ranks):
    rng = random.Random(2)
    letters = "ab né\n  ü's12<|endoftext|>"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(600))) for _ in range(400)]
    texts += ["", None, " ", "word " * 30_000, texts[0]]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(40)
    rows = pack_texts(docs, ranks, size=128, n_open=4).collect()

    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        by_doc[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, expected in enumerate(_ids([t or "" for t in texts])):
        pieces = sorted(by_doc[i])
        assert [x for _, ids, _ in pieces for x in ids] == expected
        assert [start for start, _, _ in pieces] == np.cumsum([0, *(len(ids) for _, ids, _ in pieces)])[:-1].tolist()
        assert {n for _, _, n in pieces} == {len(expected)}
    short = []
    for pieces in by_sequence.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        short.append(sum(n for _, n in pieces))
    short = sorted(n for n in short if n != 128)
    assert short == [1 << b for b in range(7) if sum(short) >> b & 1]
    # most documents stay whole: each cut ends a sequence
    assert len(rows) <= len(texts) + len(by_sequence)


def test_no_documents(spark, ranks):
    assert pack_texts(spark.createDataFrame([], "doc_id string, text string"), ranks).collect() == []
