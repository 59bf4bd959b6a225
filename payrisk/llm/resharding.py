"""Resharding with the least data moved.

Sizes of the present shards and capacities of the new ones form a transport problem, solved as a
minimum-cost flow: a byte that stays costs nothing. The flow says how many bytes each old shard hands
to each new one. Documents then follow it in blocks, so that only the shard totals meet in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.session import new_run_dir

#: Each old shard is cut into blocks by size class and, within a class, into parts by id: at least
#: LEAST_PARTS, and as many more as keep a part below PART_DOCUMENTS.
LEAST_PARTS = 16
PART_DOCUMENTS = 100_000


def cheapest_transfers(sizes: list[int], capacities: list[int], cost: np.ndarray | None = None) -> np.ndarray:
    """Bytes that go from each old shard (row) to each new one (column) at the lowest total cost.

    ``cost`` is the price of a byte for each pair; by default staying in the shard of the same number
    is free and any other move costs 1. The capacities must hold all sizes. Each round sends as much
    as possible along the cheapest path, which may take back part of an earlier transfer.
    """
    left, room = np.array(sizes, np.int64), np.array(capacities, np.int64)
    if left.sum() > room.sum():
        raise ValueError(f"capacities of {room.sum()} bytes cannot hold {left.sum()}")
    if cost is None:
        cost = 1.0 - np.eye(len(left), len(room))
    flow = np.zeros(cost.shape, np.int64)
    while left.any():
        to_old, to_new = np.where(left > 0, 0.0, np.inf), np.full(len(room), np.inf)
        from_old, from_new = np.full(len(room), -1), np.full(len(left), -1)
        while True:
            reach = to_old[:, None] + cost
            nearest = reach.argmin(axis=0)
            better = reach[nearest, np.arange(len(room))] < to_new - 1e-9
            to_new[better], from_old[better] = reach.min(axis=0)[better], nearest[better]
            back = np.where(flow > 0, to_new[None, :] - cost, np.inf)
            nearest = back.argmin(axis=1)
            shorter = back[np.arange(len(left)), nearest] < to_old - 1e-9
            if not shorter.any():
                break
            to_old[shorter], from_new[shorter] = back.min(axis=1)[shorter], nearest[shorter]
        new = end = int(np.where(room > 0, to_new, np.inf).argmin())
        path, amount = [], room[end]
        while True:
            old = int(from_old[new])
            path.append((old, new, 1))
            if from_new[old] < 0:
                break
            new = int(from_new[old])
            path.append((old, new, -1))
            amount = min(amount, flow[old, new])
        amount = min(amount, left[old])
        for i, j, sign in path:
            flow[i, j] += sign * amount
        left[old] -= amount
        room[end] -= amount
    return flow


def even_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (i < total % shards) for i in range(shards)]


def reshard(docs: DataFrame, old_shards: int, new_shards: int, size_col: str = "size", old_col: str = "old_shard",
            id_col: str = "doc_id") -> DataFrame:
    """Every input row with ``shard``, 0 to ``new_shards`` - 1, and ``slot``, gapless from 0 in each.

    The new shards' sizes are near equal, and as few bytes as possible leave the shard of their number
    in ``old_col``. Large documents come first in each old shard and stay; the cuts fall among the
    smallest, so a shard misses its size by about one small document for each transfer. Null ids are
    ids like any other; rows that repeat an id and size share a shard and may swap slots. Neither size nor
    old shard may be null.
    An empty table gives an empty result. Input columns named like an output give way to it.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "reshard")
    totals = {r["shard"]: r for r in docs.groupBy(F.col(old_col).alias("shard"))
              .agg(F.sum(size_col).alias("bytes"), F.count("*").alias("documents"))
              .filter(F.col("shard").between(0, old_shards - 1)).collect()}
    sizes = [totals[i]["bytes"] if i in totals else 0 for i in range(old_shards)]
    parts = [max(LEAST_PARTS, -(-totals[i]["documents"] // PART_DOCUMENTS) if i in totals else 0) for i in range(old_shards)]
    flow = cheapest_transfers(sizes, even_capacities(sum(sizes), new_shards))
    cuts = []
    for i, row in enumerate(flow):
        order = sorted(np.flatnonzero(row), key=lambda j: (j != i, j))
        ends = np.cumsum(row[order])
        cuts.append((i, [(int(end), int(j)) for end, j in zip(ends, order, strict=True)]))
    cuts = spark.createDataFrame(cuts, "cut_shard int, cuts array<struct<upto: long, shard: int>>")

    old, size, id_ = (docs[f"`{c}`"] for c in (old_col, size_col, id_col))
    place = {"old": old.cast("int"), "class": -F.length(F.bin(size)), "part": F.pmod(F.xxhash64(id_), F.get(F.lit(parts), old.cast("int"))),
             "key": F.struct(id_.alias("id"), size.alias("bytes"))}
    narrow = docs.select(*[value.alias(name) for name, value in place.items()])
    block = ["old", "class", "part"]
    # One row for each block, however many documents there are. It is written, like the tables below, so
    # that Spark knows its true size when it picks the join.
    before = Window.partitionBy("old").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    narrow.groupBy(*block).agg(F.sum("key.bytes").alias("b")).select(
        *block, F.coalesce(F.sum("b").over(before), F.lit(0)).alias("start")).write.parquet(f"{run}/starts")
    in_block = Window.partitionBy(*block).orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("start") + F.sum("key.bytes").over(in_block) - F.col("key.bytes") / 2
    cut = narrow.join(spark.read.parquet(f"{run}/starts"), block).withColumn("middle", middle).join(
        F.broadcast(cuts), F.col("old") == F.col("cut_shard"))
    cut = cut.withColumn("shard", F.get(F.filter("cuts", lambda c: c["upto"] >= F.col("middle")), F.lit(0))["shard"])
    # Where in a block each new shard begins. That is all it takes to place a document.
    cut.groupBy(*block, "shard").agg(F.min("key").alias("first")).groupBy(*block).agg(
        F.sort_array(F.collect_list(F.struct("first", "shard"))).alias("begins")).write.parquet(f"{run}/begins")

    def placed(rows: DataFrame) -> DataFrame:
        begun = F.filter("begins", lambda b: b["first"] <= F.col("key"))
        return rows.join(spark.read.parquet(f"{run}/begins"), block).withColumn("shard", F.element_at(begun, -1)["shard"])

    here = ["shard", *block]
    earlier = Window.partitionBy("shard").orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    placed(narrow).groupBy(*here).count().select(
        *here, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first_slot")).write.parquet(f"{run}/first-slots")
    # The only step that moves whole rows. In this order each new shard lies in few tasks, which write it.
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), *[value.alias(name) for name, value in place.items()])
    moved = placed(rows).repartitionByRange(*here)
    rank = F.row_number().over(Window.partitionBy(*here).orderBy("key")) - 1
    moved = moved.withColumn("rank", rank).join(spark.read.parquet(f"{run}/first-slots"), here)
    results = {"shard": F.col("shard"), "slot": (F.col("first_slot") + F.col("rank")).cast("long")}
    return moved.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c.lower() not in results],
                        *[value.alias(name) for name, value in results.items()])


def write_changed_shards(resharded: DataFrame, old_col: str = "old_shard", out_dir: str | None = None) -> DataFrame:
    """Write the shards that gain or lose rows, and list where every shard now lies.

    Returns ``shard, rows, changed, path``. A shard that keeps exactly its rows isn't written; its path
    is null, and its present files go on serving. The rest goes to a new folder, so readers of the old
    shards aren't disturbed.
    """
    spark = resharded.sparkSession
    out = f"{out_dir or new_run_dir(spark, 'reshard')}/shards"
    leaves = resharded.groupBy(F.col(old_col).cast("int").alias("shard")).agg(
        F.lit(0).alias("rows"), F.count_if(F.col(old_col) != F.col("shard")).alias("moved"))
    arrives = resharded.groupBy("shard").agg(
        F.count("*").alias("rows"), F.count_if(~F.col(old_col).eqNullSafe(F.col("shard"))).alias("moved"))
    shards = leaves.union(arrives).groupBy("shard").agg(
        F.sum("rows").alias("rows"), (F.sum("moved") > 0).alias("changed"))
    changed = shards.filter("changed").select("shard")
    resharded.join(F.broadcast(changed), "shard").write.partitionBy("shard").parquet(out)
    return shards.filter("rows > 0").withColumn("path", F.when(
        F.col("changed"), F.concat(F.lit(f"{out}/shard="), F.col("shard").cast("string"))))
