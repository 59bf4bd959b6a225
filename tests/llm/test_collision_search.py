"""Neighbours found by counting collisions against all distances."""

import math

import numpy as np

from payrisk.llm.collision_search import collisions_needed, nearest_neighbours

VECTORS = "vec_id long, embedding array<float>, score string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "clash") for i, v in rows], VECTORS)


def brute_force(rows, queries, k):
    """The whole answer, in order."""
    distance = lambda a, b: math.sqrt(sum((float(np.float32(x)) - float(np.float32(y))) ** 2 for x, y in zip(a, b, strict=True)))
    return {q: sorted((distance(v, w), i) for i, w in rows if i != q)[:k] for q, v in queries}


def found(result):
    answers = {}
    for r in result.orderBy("query_id", "rank").collect():
        answers.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert r["rank"] == len(answers[r["query_id"]])
    return answers


def test_finds_the_nearest_of_random_and_of_clustered_vectors(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((20, 24)) * 2
    for vectors in (random.standard_normal((1500, 24)), centres[random.integers(0, 20, 1500)] + random.standard_normal((1500, 24)) / 4):
        rows = list(enumerate(vectors))
        want = brute_force(rows, rows[::50], 10)
        got = found(nearest_neighbours(table(spark, rows), table(spark, rows[::50]), index_vectors=400, block_queries=12))
        hits = sum(len({i for _, i in want[q]} & {i for _, i in got[q]}) for q in want)
        assert hits >= 0.95 * 10 * len(want) and all(len(a) == 10 and a == sorted(a) for a in got.values())


def test_equal_vectors_go_by_id_and_few_candidates_all_count(spark):
    rows = [(i, [1, 0]) for i in range(40)] + [(50, [0, 1])]
    got = found(nearest_neighbours(table(spark, rows), table(spark, [rows[3], rows[-1]]), k=5))
    assert got == {3: [(0.0, i) for i in (0, 1, 2, 4, 5)], 50: [(math.sqrt(2), i) for i in range(5)]}
    few = found(nearest_neighbours(table(spark, rows[:3]), table(spark, rows[:1])))
    assert few == {0: [(0.0, 1), (0.0, 2)]}


def test_odd_vectors_take_no_part(spark):
    odd = [(2, None), (3, []), (4, [0, 0]), (5, [1, None]), (6, [float("nan"), 1]), (7, [float("-inf"), 1]), (8, [1, 2, 3]), (None, [1, 1])]
    rows = [(0, [1, 2]), (1, [2, 2]), (1, [2, 2]), *odd]
    assert found(nearest_neighbours(table(spark, rows), table(spark, rows))) == {0: [(1.0, 1), (1.0, 1)], 1: [(1.0, 0)]}
    assert found(nearest_neighbours(table(spark, []), table(spark, []))) == {}


def test_collisions_needed_keep_the_chance_of_a_miss():
    inside, needed = math.erf(1 / math.sqrt(2)), collisions_needed(64, 0.02)
    missed = lambda least: sum(math.comb(64, i) * inside ** i * (1 - inside) ** (64 - i) for i in range(least))
    assert missed(needed) <= 0.02 < missed(needed + 1)
