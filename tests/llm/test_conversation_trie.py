"""The tree of shared beginnings against a plain version; all turns are made up for the test."""

import collections
import hashlib
import random

import pytest

from stackwise.llm.conversation_trie import list_positions, ordered_turns, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(talks):
    """``talks`` maps an id to its (role, text) turns."""
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for i, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
        ends[tuple(turns)].append(i)
    children = collections.defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saves = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saves[path] = sum(saves[c] for c in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    return sorted(
        (
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children[path]), leaves[path], saves[path],
            hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest(),
        )
        for path, ids in members.items()
    )


def _trie(df):
    assert df.columns == COLUMNS
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(x if x is not None else -1 for x in r))


def _plain(talks):
    return sorted(plain_trie(talks), key=lambda r: tuple(x if x is not None else -1 for x in r))


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(3)
    made = {i: [(rng.choice("ua"), rng.choice(["hé", "ho", "", "a longer turn"])) for _ in range(rng.randrange(6))] for i in range(150)}
    made[200] = made[201] = [("u", f"turn {d}") for d in range(300)]
    return made


def _rows(talks):
    return [(i, d, role, text, "x") for i, turns in talks.items() for d, (role, text) in enumerate(turns)]


def test_trie_equals_a_plain_one(spark, talks):
    turns = spark.createDataFrame(_rows(talks), "conv_id long, turn int, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(i,) for i in talks], "id long")
    assert _trie(prefix_trie(ordered_turns(turns), ids, short=100)) == _plain(talks)


def test_odd_turns(spark):
    """Null turns come first, null roles and texts are empty, repeated rows count, rows without an id don't."""
    rows = [(1, 2, "u", "b"), (1, None, None, "a"), (2, 1, "", "a"), (2, 5, "u", None), (2, 5, "u", None), (None, 1, "u", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    expected = {1: [("", "a"), ("u", "b")], 2: [("", "a"), ("u", ""), ("u", "")]}
    assert _trie(prefix_trie(ordered_turns(turns))) == _plain(expected)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert _trie(prefix_trie(ordered_turns(turns))) == []


def test_list_positions(spark):
    order = list(range(500))
    random.Random(1).shuffle(order)
    arcs = spark.createDataFrame(list(zip(order, [*order[1:], None])), "arc long, next long")
    got = {r["arc"]: r["place"] for r in list_positions(arcs, short=10).collect()}
    assert got == {arc: place for place, arc in enumerate(order)}
