"""The trie of conversations against one built turn by turn in Python."""

import hashlib
import random

import pytest

from payrisk.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, conversation string"


def expected(conversations):
    """Nodes by path, from whole conversations: ``{id: [(role, text), ...]}``."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    nodes = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        nodes.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children), len(leaves), saved,
                      hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("ranges", [1, 7])
def test_equals_a_trie_built_turn_by_turn(spark, ranges):
    choose = random.Random(3)
    conversations = {i: [(choose.choice(["user", "assistant", ""]), choose.choice(["a b", "a", ""])) for _ in range(choose.randint(0, 5))]
                     for i in range(150)}
    conversations |= {i: [("user", "the same"), ("assistant", "words again")] for i in range(1000, 1400)}  # a hot conversation
    rows = [(i, t, role or None, text or None, "clash") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations] + [(5,), (None,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids, least_ranges=ranges)
    key = lambda row: (row[1], row[0], row[-1], str(row))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected(conversations), key=key)


def test_orders_turns_with_nulls_first_and_counts_repeated_rows(spark):
    rows = [(1, 2, "user", "last", ""), (1, None, "user", "first", ""), (1, 2, "user", "last", ""), (None, 1, "user", "lost", ""),
            (2, 0, "user", "first", "")]
    got = {(r["depth"], r["conv_id"]): r for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(got) == {(0, 1), (1, 1), (2, 1), (3, 1)}
    assert got[1, 1]["n_convs"] == 2 and got[0, 1]["saved_tokens"] == 1


def test_long_conversation_and_empty_table(spark):
    rows = [(c, t, "user", f"turn {t}" if t < 2990 else f"turn {c}", "") for c in (1, 2) for t in range(3000)]
    got = prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert len(got) == 1 + 2990 + 2 * 10
    assert {r["n_leaves"] for r in got if r["depth"] <= 2990} == {2}
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
