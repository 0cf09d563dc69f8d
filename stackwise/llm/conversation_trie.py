"""Conversations that begin alike, as a tree of shared beginnings.

Each different sequence of first turns is a node below the sequence that is one
turn shorter. Serving or training on such a tree computes a shared beginning
once; the totals of a subtree tell what that saves.

Totals come from an Euler tour: every node is entered and left once, and the
tour is a linked list of these arcs. List ranking finds each arc's place: in
every round some arcs take over the one after them, until the rest fits in one
task; then the rounds are undone. A subtree's total is the difference of two
prefix sums, at the arcs that leave and enter its top. So neither a very deep
conversation nor a beginning shared by all others lands in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwise.llm.shared import join_facts, saved
from stackwise.operators.order import numbered
from stackwise.operators.prefix import running_sums

#: A list of so many arcs is ranked in one task.
SHORT_LIST = 1 << 16
#: Rows of one conversation, ids of one ending, or arcs of the tour that one task sums or joins at a time.
STRETCH = 4096

_HASHES = ["h1", "h2", "h3", "h4"]


def ordered_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Turns as (id, depth, role, text) with depth 1, 2, 3... inside each conversation.

    A null turn number comes first; equal ones are ordered by role and text. A
    null role or text is empty, and repeated rows are turns of their own. Rows
    without an id are left out.
    """
    named = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).filter("id IS NOT NULL")
    placed = numbered(named, ["id", F.asc_nulls_first("turn"), "role", "text"], "at")
    firsts = saved(placed.groupBy("id").agg(F.min("at").alias("first"), F.count("*").alias("n")), "conversation-starts")
    return join_facts(placed, firsts, "id", "n").select("id", (F.col("at") - F.col("first") + 1).alias("depth"), "role", "text")


def list_positions(arcs: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """Places 0, 1, 2... of a linked list's members, given as (arc, next) with a null ``next`` at the end.

    Each round draws a coin for every member. One with heads takes over a next
    one with tails, which shortens the list by a quarter.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after = {arc: (then, steps) for batch in batches for arc, then, steps in zip(*(c.to_pylist() for c in batch.columns))}
        at = next(iter(after.keys() - {then for then, _ in after.values()}), None)
        order, places, place = [], [], 0
        while at is not None:
            order.append(at)
            places.append(place)
            at, steps = after[at]
            place += steps
        yield pa.RecordBatch.from_arrays([pa.array(order, pa.int64()), pa.array(places, pa.int64())], ["arc", "place"])

    links = saved(arcs.select(F.col("arc").cast("long"), F.col("next").cast("long"), F.lit(1).cast("long").alias("steps")), "tour")
    rounds = []
    while links.count() > short:
        heads = F.xxhash64("arc", F.lit(len(rounds))) % 2 == 0
        first = links.filter(heads)
        second = links.filter(~heads).select(*(F.col(c).alias(f"{c}_2") for c in links.columns))
        met = saved(first.join(second, F.col("next") == F.col("arc_2"), "full"), "tour-round")
        rounds.append(met.filter("arc IS NOT NULL AND arc_2 IS NOT NULL").select("arc_2", "arc", "steps"))
        alone = F.col("arc_2").isNull()
        links = met.select(
            F.coalesce("arc", "arc_2").alias("arc"),
            F.when(alone, F.col("next")).otherwise(F.col("next_2")).alias("next"),
            (F.coalesce("steps", F.lit(0)) + F.coalesce("steps_2", F.lit(0))).alias("steps"),
        )
    places = saved(links.repartition(1).mapInArrow(walk, "arc long, place long"), "tour-places")
    for taken in reversed(rounds):
        back = taken.join(places, "arc").select(F.col("arc_2").alias("arc"), (F.col("place") + F.col("steps")).alias("place"))
        places = saved(places.unionByName(back), "tour-places")
    return places


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids (key, id) of each key, joined by commas.

    A hash must read its input in order, so one task reads all ids of a key, but
    as a stream of long strings that other tasks have joined.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for new, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if new == key:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((key, state.hexdigest()))
                key, state = new, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["key", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    placed = numbered(ends, ["key", "id"], "at").withColumn("part", F.floor(F.col("at") / STRETCH))
    joined = placed.groupBy("key", "part").agg(F.array_join(F.transform(F.array_sort(F.collect_list("id")), lambda i: i.cast("string")), ",").alias("ids"))
    return joined.repartition("key").sortWithinPartitions("key", "part").select("key", "ids").mapInArrow(digest, "key string, ends_sha256 string")


def _nodes(turns: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node (key, id) at which each conversation ends."""
    depth = F.col("depth")
    # The sum of what the turns hash to, each with its depth, names their sequence. Four parts of 32 bits never overflow.
    one, two = F.xxhash64("role", "text", "depth"), F.xxhash64("depth", "text", "role")
    own = [F.shiftright(one, 32), one.bitwiseAND(0xFFFFFFFF), F.shiftright(two, 32), two.bitwiseAND(0xFFFFFFFF)]
    hashed = turns.select("id", "depth", F.length("text").alias("chars"), *(h.alias(f"own_{n}") for h, n in zip(own, _HASHES)))
    summed = running_sums(hashed, {n: F.col(f"own_{n}") for n in _HASHES}, ["depth"], F.floor(depth / STRETCH), ["id"])
    key = F.md5(F.concat_ws(",", *_HASHES, "depth"))
    parent = F.md5(F.concat_ws(",", *(F.col(n) - F.col(f"own_{n}") for n in _HASHES), depth - 1))
    root = F.md5(F.lit(",".join("0" * (len(_HASHES) + 1))))
    below = summed.select(key.alias("key"), parent.alias("parent"), "depth", "id", F.col("chars").cast("long").alias("chars"))
    top = ids.select(root.alias("key"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"), "id", F.lit(0).cast("long").alias("chars"))
    passes = saved(below.unionByName(top), "trie-passes")
    nodes = passes.groupBy("key").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars")
    )
    ends = passes.groupBy("id").agg(F.max_by("key", "depth").alias("key"))
    return nodes, ends


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT_LIST) -> DataFrame:
    """The tree of shared beginnings of conversations.

    ``turns`` has (id, depth, role, text) as :func:`ordered_turns` gives them.
    ``conversations`` may name all ids, as column ``id``, to count those without
    turns too. Returns one row per node: ``conv_id`` (the smallest
    conversation that begins so), ``depth``, ``parent_conv_id`` (null at the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree),
    ``saved_tokens`` (characters of the subtree's last turns, each counted once
    for every conversation but the first) and ``ends_sha256`` (of the ids of the
    conversations that end here, ascending and joined by commas). Without
    conversations there are no rows. Beginnings are told apart by 128-bit hashes.
    """
    ids = turns.select("id") if conversations is None else conversations.select("id").union(turns.select("id"))
    nodes, ends = _nodes(turns, ids.filter("id IS NOT NULL").distinct())
    nodes = saved(numbered(nodes, ["depth", "parent", "key"], "node"), "trie-nodes")
    # siblings have neighbouring numbers
    broods = saved(nodes.filter("parent IS NOT NULL").groupBy("parent").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n_children")), "trie-broods")
    inner = nodes.join(broods.withColumnRenamed("parent", "key"), "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    inner = saved(inner.drop("last"), "trie-inner")
    above = nodes.select(F.col("key").alias("parent"), F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id")).join(broods.select("parent", "last", "n_children"), "parent")
    kin = saved(join_facts(nodes.select("node", "parent"), saved(above, "trie-parents"), "parent", "n_children"), "trie-kin")

    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    down = inner.select(enter.alias("arc"), F.coalesce(F.col("first") * 2, leave).alias("next"))
    on = kin.select(leave.alias("arc"), F.when(F.col("node") == F.col("last"), F.col("up") * 2 + 1).otherwise((F.col("node") + 1) * 2).alias("next"))
    end = nodes.filter("parent IS NULL").select(leave.alias("arc"), F.lit(None).cast("long").alias("next"))
    places = list_positions(down.unionByName(on).unionByName(end), short)

    worth = inner.select("node", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("worth"))
    entering = F.col("arc") % 2 == 0
    tour = places.withColumn("node", F.shiftright("arc", 1)).join(worth, "node").select(
        "node", "place", entering.alias("entering"), *(F.when(entering, F.col(c)).otherwise(0).alias(c) for c in ("leaf", "worth"))
    )
    tour = running_sums(tour, {"leaves": F.col("leaf"), "saved": F.col("worth")}, ["place"], F.floor(F.col("place") / (16 * STRETCH)))
    totals = tour.groupBy("node").agg(
        F.sum(F.when(F.col("entering"), F.col("leaf") - F.col("leaves")).otherwise(F.col("leaves"))).alias("n_leaves"),
        F.sum(F.when(F.col("entering"), F.col("worth") - F.col("saved")).otherwise(F.col("saved"))).alias("saved_tokens"),
    )
    return (
        inner.join(totals, "node").join(kin.select("node", "parent_conv_id"), "node", "left").join(_digests(ends), "key", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
