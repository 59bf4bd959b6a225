"""The trie of the beginnings that conversations share.

A conversation is the path of its turns' hashes. Sorted by path, conversations that begin alike lie
together, so a range partition holds most nodes of the trie whole and finishes them in one scan. Only
nodes that reach across the border of two ranges are in several: the prefixes that the paths at the
border share. Their trie, the skeleton, is small; every task knows it, and hands over partial figures for its nodes,
which are added up.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.text import filled, word_count
from payrisk.session import new_run_dir

#: Characters of a turn's hash in a path.
KEY = 32
#: Turns in a range, about, and the number of ranges at least.
RANGE_TURNS, LEAST_RANGES = 1_000_000, 32
#: Ids that a task joins to one text at most.
ID_LIST = 10_000
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, place int, parent_place int, words long, part long, ids string")
#: What a node says of itself once it is finished.
FIGURES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")

SCANNED = pa.schema([(c, pa.string() if t == "string" else pa.int32() if t == "int" else pa.int64())
                     for c, t in (column.split() for column in NODES.split(", "))])

Trie = list[dict[str, int]]


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, path, words`` for each distinct id of ``conversations``: the hashes of its turns end to end,
    and how many words each turn has."""
    role, text = filled(F.col("role")), filled(F.col("text"))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    paths = turns.select("conv_id", F.struct("turn", key.alias("key"), word_count(text).alias("words")).alias("t")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("t"))
    return conversations.select("conv_id").distinct().join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce(F.array_join("t.key", ""), F.lit("")).alias("path"),
        F.coalesce("t.words", F.array().cast("array<long>")).alias("words"))


def shared_turns(a: str, b: str) -> int:
    """How many turns two paths share from the first on."""
    if a == b:
        return len(a) // KEY
    start, most = 0, min(len(a), len(b)) // KEY
    while start < most and a[start * KEY:(start + 1) * KEY] == b[start * KEY:(start + 1) * KEY]:
        start += 1
    return start


@F.arrow_udf(T.StringType())
def shared_prefix(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([x[:KEY * shared_turns(x, y)] for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.string())


def skeleton(ranges: DataFrame) -> Trie:
    """The nodes that lie in more than one range, as a table of children for each; the root is node 0."""
    ends = ranges.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    before = ends.withColumn("before", F.lag("last").over(Window.orderBy("range"))).filter("before is not null")
    trie: Trie = [{}]
    for row in before.select(shared_prefix("before", "first").alias("path")).distinct().collect():
        node = 0
        for at in range(0, len(row["path"]), KEY):
            key = row["path"][at:at + KEY]
            if key not in trie[node]:
                trie[node][key] = len(trie)
                trie.append({})
            node = trie[node][key]
    return trie


class OpenNode:
    """A node whose conversations are being read."""
    __slots__ = ("place", "words", "low", "members", "children", "leaves", "saved", "ends", "ids", "waiting")

    def __init__(self, place: int | None, words: int):
        self.place, self.words, self.low = place, words, None
        self.members = self.children = self.leaves = self.saved = 0
        self.ends = None if place is not None else hashlib.sha256()
        self.ids: list[int] = []  # of conversations that end here, where other ranges may have more of them
        self.waiting: list[dict] = []  # finished children, which lack the smallest id of this node


def _scan_range(trie: Trie):
    """Sorted ``range, path, conv_id, words`` rows in; finished nodes, partial figures and ids out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        stack, last_path, last_range, lists = [OpenNode(0, 0)], "", None, 0

        def give_ids(node: OpenNode) -> None:
            nonlocal lists
            out.append({"place": node.place, "part": last_range << 32 | lists, "ids": ",".join(map(str, node.ids))})
            node.ids, lists = [], lists + 1

        def close() -> None:
            node, depth = stack.pop(), len(stack)
            figures = {"conv_id": node.low, "depth": depth, "n_convs": node.members, "n_children": node.children}
            if node.place is None:
                figures |= {"n_leaves": node.leaves or 1, "saved_tokens": node.saved + (node.members - 1) * node.words,
                            "ends_sha256": node.ends.hexdigest()}
                for child in node.waiting:
                    out.append(child | {"parent_conv_id": node.low})
            else:
                out.append(figures | {"n_leaves": node.leaves, "saved_tokens": node.saved, "place": node.place, "words": node.words})
                if node.ids:
                    give_ids(node)
            if not stack:
                return
            parent = stack[-1]
            parent.low = node.low if parent.low is None else min(parent.low, node.low)
            parent.members += node.members
            if node.place is not None:
                parent.leaves += node.leaves
                parent.saved += node.saved
                return
            parent.children += 1
            parent.leaves += figures["n_leaves"]
            parent.saved += figures["saved_tokens"]
            if parent.place is None:
                parent.waiting.append(figures)
            else:
                out.append(figures | {"parent_place": parent.place})

        def rows_out() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pylist(out, schema=SCANNED)
            out.clear()
            return batch

        for batch in batches:
            for here, path, conv_id, words in zip(*(batch[c].to_pylist() for c in ("range", "path", "conv_id", "words")), strict=True):
                shared = shared_turns(last_path, path)
                if here != last_range and last_range is not None:
                    while stack:
                        close()
                    stack, shared = [OpenNode(0, 0)], 0
                last_range = here
                while len(stack) > shared + 1:
                    close()
                for at in range(shared, len(words)):
                    place = stack[-1].place
                    stack.append(OpenNode(None if place is None else trie[place].get(path[at * KEY:(at + 1) * KEY]), words[at]))
                node, last_path = stack[-1], path
                if node.place is None:
                    node.ends.update((f",{conv_id}" if node.members else str(conv_id)).encode())
                else:
                    node.ids.append(conv_id)
                    if len(node.ids) == ID_LIST:
                        give_ids(node)
                node.low = conv_id if node.low is None else min(node.low, conv_id)
                node.members += 1
                if len(out) >= ID_LIST:
                    yield rows_out()
        if last_range is not None:
            while stack:
                close()
            yield rows_out()
    return run


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``place, ids`` rows in order in, a hash of each place's joined ids out."""
    current, digest, done = None, None, []
    for batch in batches:
        for place, ids in zip(batch["place"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if place != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = place, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
    if digest:
        done.append((current, digest.hexdigest()))
    yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.int32()), pa.array([h for _, h in done], pa.string())],
                                     ["place", "ends_sha256"])


def skeleton_figures(partial: DataFrame, trie: Trie) -> list[tuple]:
    """``(place, *FIGURES)`` for each node of the skeleton, from the partial figures of all ranges."""
    rows = partial.filter("place is not null and ids is null").groupBy("place").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    ends = partial.filter("ids is not null").select("place", "part", "ids").repartition("place").sortWithinPartitions(
        "place", "part").mapInArrow(_hash_lists, "place int, ends_sha256 string")
    found = {row["place"]: row for row in rows.join(ends, "place", "left").collect()}
    nothing, leaves, saved = hashlib.sha256().hexdigest(), [0] * len(trie), [0] * len(trie)
    for place in reversed(range(len(trie))):  # children come after their parents
        row, below = found[place], trie[place].values()
        leaves[place] = row["n_leaves"] + sum(leaves[c] - found[c]["n_leaves"] for c in below) or 1
        saved[place] = row["saved_tokens"] + (row["n_convs"] - 1) * row["words"] + sum(saved[c] - found[c]["saved_tokens"] for c in below)
    parents = {child: found[place]["conv_id"] for place, children in enumerate(trie) for child in children.values()}
    return [(place, row["conv_id"], row["depth"], parents.get(place), row["n_convs"], row["n_children"] + len(trie[place]),
             leaves[place], saved[place], row["ends_sha256"] or nothing) for place, row in found.items()]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = RANGE_TURNS,
                least_ranges: int = LEAST_RANGES) -> DataFrame:
    """A row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` lists the ids, those without turns too,
    and defaults to the ids of the turns. A node has its smallest member as ``conv_id``, its ``depth`` in
    turns, ``parent_conv_id`` (null for the empty beginning), ``n_convs``, ``n_children``, ``n_leaves``
    (nodes below it, or itself, that nothing continues), ``saved_tokens`` (words that needn't be read
    again where its and all longer beginnings are read once) and ``ends_sha256``, a hash of the ids of the
    conversations that end here.

    Turns come in order of ``turn``, null first; equal ones in an order that the turns' hashes decide.
    Repeated rows are turns of their own. A null role or text is empty. Turns without a conversation are
    left out, like ids that aren't listed. Other columns don't matter. An empty table gives an empty
    result. A conversation's hashes must fit one row: 40 bytes a turn.
    """
    spark, run = turns.sparkSession, new_run_dir(turns.sparkSession, "prefix-trie")
    members = (turns if conversations is None else conversations).select("conv_id").filter("conv_id is not null")
    conversation_paths(turns, members).write.parquet(f"{run}/paths")
    paths = spark.read.parquet(f"{run}/paths")
    ranges = max(least_ranges, math.ceil((paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0) / range_turns))
    # The id is part of the order, so that many equal conversations spread over several ranges.
    paths.repartitionByRange(ranges, "path", "conv_id").withColumn("range", F.spark_partition_id()).write.parquet(f"{run}/ranges")
    ordered = spark.read.parquet(f"{run}/ranges")
    trie = skeleton(ordered)
    ordered.select("range", "path", "conv_id", "words").repartition("range").sortWithinPartitions("range", "path", "conv_id").mapInArrow(
        _scan_range(trie), NODES).write.parquet(f"{run}/nodes")
    nodes = spark.read.parquet(f"{run}/nodes")
    if nodes.isEmpty():
        return nodes.select(*FIGURES)
    # A row for each node of the skeleton, which every task held already.
    crossing = spark.createDataFrame(skeleton_figures(nodes, trie), "at int, " + ", ".join(
        f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in FIGURES))
    above = F.broadcast(crossing.select("at", F.col("conv_id").alias("above")))
    inside = nodes.filter("place is null").join(above, F.col("parent_place") == F.col("at"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return inside.select(*FIGURES).union(crossing.select(*FIGURES))
