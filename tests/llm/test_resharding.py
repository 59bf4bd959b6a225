import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from payrisk.llm import queries, resharding
from payrisk.llm.resharding import cheapest_transfers, even_capacities, reshard, write_changed_shards

SCHEMA = "doc_id long, size long, old_shard int, slot string"


def test_transfers_move_the_fewest_bytes():
    rng = random.Random(10)
    for _ in range(100):
        sizes = [rng.randrange(100) for _ in range(rng.randrange(1, 9))]
        capacities = even_capacities(sum(sizes), rng.randrange(1, 9))
        flow = cheapest_transfers(sizes, capacities)
        assert flow.sum(axis=1).tolist() == sizes and (flow.sum(axis=0) <= capacities).all() and (flow >= 0).all()
        stays = sum(min(a, b) for a, b in zip(sizes, capacities, strict=False))
        assert sum(flow[i, i] for i in range(min(flow.shape))) == stays
    with pytest.raises(ValueError):
        cheapest_transfers([5], [4])


@pytest.mark.parametrize("part_documents", [100_000, 50])
def test_shards_are_even_and_slots_gapless(spark, monkeypatch, part_documents):
    monkeypatch.setattr(resharding, "PART_DOCUMENTS", part_documents)
    rng = random.Random(11)
    rows = [(i, int(rng.lognormvariate(6, 1)) + 16, rng.choice([0, 0, 0, 1, 2, 5]), "x") for i in range(5000)]
    rows += [(None, 20, 1, "x"), (7, 20, 1, "x"), (7, 20, 1, "x")]
    placed = reshard(spark.createDataFrame(rows, SCHEMA), 6, 8).collect()
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    mean = sum(r[1] for r in rows) / 8
    assert len(placed) == len(rows) and sorted(sizes) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(size == pytest.approx(mean, rel=0.02) for size in sizes.values())
    moved = sum(r["size"] for r in placed if r["shard"] != r["old_shard"])
    least = sum(max(0, sum(r[1] for r in rows if r[2] == i) - mean) for i in range(6))
    assert moved == pytest.approx(least, rel=0.05)


def test_only_changed_shards_are_written(spark):
    rows = [(i, 10, i % 2, "x") for i in range(20)] + [(20 + i, 10, 2, "x") for i in range(30)]
    placed = reshard(spark.createDataFrame(rows, SCHEMA).filter("old_shard < 2"), 2, 2)
    assert {r["path"] for r in write_changed_shards(placed).collect()} == {None}
    placed = reshard(spark.createDataFrame(rows, SCHEMA), 3, 4)
    written = write_changed_shards(placed).collect()
    assert sum(r["rows"] for r in written) == 50
    for r in written:
        if r["path"]:
            assert spark.read.parquet(r["path"]).count() == r["rows"]


def test_empty_table(spark):
    assert reshard(spark.createDataFrame([], SCHEMA), 3, 4).count() == 0


@pytest.mark.parametrize("old_shards, new_shards", [(3, 5), (1, 1)])
def test_texts_move_to_their_new_shards(spark, tmp_path, monkeypatch, old_shards, new_shards):
    rows = [(i, f"text {i} " * (i % 7), f"source {i % 4}") for i in range(200)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    folders = []
    monkeypatch.setattr(resharding, "new_run_dir", lambda spark, job: folders.append(f"{tmp_path}/run-{len(folders)}") or folders[-1])
    placed = queries.even_shards(spark, str(tmp_path), old_shards, new_shards)
    crc = F.crc32(F.coalesce("text", F.lit("")))
    assert sorted(r[0] for r in placed.select("text_crc32").collect()) == sorted(r[0] for r in docs.select(crc).collect())
    if new_shards > 1:
        written = spark.read.parquet(f"{folders[-1]}/shards")
        assert sorted(map(str, written.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
