import random

import pytest

from payrisk.llm.mixing import land, mix_sources, settle, source_targets

SCHEMA = "doc_id long, source string, size long, target string"


def plain_targets(sizes):
    """Targets by weights 5, 2, 1: fill up sources at three times their size until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, free, targets = sum(sizes.values()), set(order), {}
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > 3 * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in free}
        for s in full:
            targets[s] = 3 * sizes[s]
        left, free = left - sum(3 * sizes[s] for s in full), free - full
    return targets


def rows_of(sizes, seed=9):
    rng, rows = random.Random(seed), []
    for source, n in sizes.items():
        rows += [(len(rows) + i, source, int(rng.lognormvariate(4, 1)), "x") for i in range(n)]
    return rows


def test_mix_meets_targets(spark):
    rows = rows_of({"web": 3000, "books": 40, "news": 500, "Wiki": 200, None: 100})
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in {r[1] for r in rows}}
    docs = spark.createDataFrame(rows, SCHEMA)
    targets = {r["source"]: r["target"] for r in source_targets(docs).collect()}
    assert targets == pytest.approx(plain_targets(sizes))
    mixed = mix_sources(docs, block_documents=300).collect()
    assert len(mixed) == len(rows) and max(r["copies"] for r in mixed) <= 3
    for source, target in targets.items():
        own = [r for r in mixed if r["source"] == source]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(target, rel=0.005)
        assert sum(r["copies"] for r in own) == pytest.approx(len(own) * target / sizes[source], abs=2)
    again = mix_sources(docs.repartition(7), block_documents=300).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in again) == sorted((r["doc_id"], r["copies"]) for r in mixed)


def test_choices_for_all_documents_are_not_broadcast(spark, capsys):
    mix_sources(spark.createDataFrame(rows_of({"web": 50}), SCHEMA)).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_chances_are_respected_on_average():
    chances, words = [0.2, 0.5, 0.7, 0.6], [5, 9, 1, 3]
    totals = [0.0] * 4
    for seed in range(4000):
        totals = [a + b for a, b in zip(totals, settle(chances, words, [1] * 4, random.Random(seed)), strict=True)]
    assert [t / 4000 for t in totals] == pytest.approx(chances, abs=0.04)


@pytest.mark.parametrize("large", [300, 3000, 20_000])
def test_a_large_document_doesnt_spoil_the_mix(large):
    """Whether the large document is taken or not, the others make up for it as far as they can."""
    for seed in range(40):
        rng = random.Random(seed)
        words = sorted([large, *(int(rng.lognormvariate(4, 1)) for _ in range(49))], reverse=True)
        share = 0.7 if large < 10_000 else 0.05
        wanted = share * sum(words)
        taken = land(settle([share] * 50, words, [1] * 50, rng), words)
        assert set(taken) <= {0.0, 1.0} and sum(w for w, t in zip(words, taken, strict=True) if t) == pytest.approx(wanted, rel=0.01)


def test_small_sources_come_near_their_targets(spark):
    rows = rows_of({"a": 50, "b": 50, "c": 50}) + [(1000, "b", 2500, "x")]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    for source in "abc":
        own = [r for r in mixed if r["source"] == source]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)


def test_odd_rows(spark):
    rows = [(1, "a", 0, "x"), (None, "a", 5, "x"), (None, "a", 5, "x"), (2, None, 7, "x"), (2, None, 7, "x"), (3, "b", 0, "x")]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(mixed) == len(rows) and all(0 <= r["copies"] <= 3 for r in mixed)
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = mix_sources(spark.createDataFrame([(1, "a", 0, "x")], SCHEMA)).collect()
    assert [r["copies"] for r in blank] == [0]
