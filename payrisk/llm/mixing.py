"""Mixing sources to target weights by balanced sampling.

Each source gets a target number of words. What that is as a multiple of the source's size splits into
whole copies of all its documents and a fraction, and the cube method picks the documents that get one
copy more: it moves the documents' fractional chances to 0 or 1, always along directions that leave
both the expected words and the expected number of documents unchanged.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.session import new_run_dir

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Documents settled together. Some OPEN of a block, of all sizes, wait for the next pass with what else
#: stays open, so that the last pass has enough to make up for a large document.
BLOCK_DOCUMENTS, OPEN = 20_000, 16
#: Large documents that landing tries both ways, where it can't come this near to the words wanted.
TRIED, NEAR = 4, 0.0005
SETTLED = 1e-9


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES
                   ) -> DataFrame:
    """``source, source_size, target`` for each source of ``sized`` (columns ``source, size``).

    Sources take the weights in turn, in code point order with null last, and share the total size by
    weight. None gets more than ``max_copies`` times its size; what it can't take is shared out again.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Windows over all sources: a row for each source, not for each document.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(max_copies)
    filling = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    # Were the sources that fill up first full, the rest would get this much per unit of weight. It is
    # largest at the first source that doesn't fill up.
    level = (F.sum("most").over(Window.partitionBy()) / max_copies
             - F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
             ) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumns({"turn": turn, "weight": weight, "most": most})
            .withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def _direction(words: list[float], documents: list[float]) -> tuple[float, float, float]:
    """A change of three chances that changes neither total."""
    (a, b, c), (x, y, z) = words, documents
    u = (b * z - c * y, c * x - a * z, a * y - b * x)
    return u if any(u) else (y, -x, 0.0)


def _swap(taken: np.ndarray, words: np.ndarray, wanted: float) -> float:
    """Take a document, leave one, or both, as long as the words come nearer to those wanted; returns how
    far they are off."""
    gap = wanted - words[taken].sum()
    while True:
        # The last place of each list stands for no document.
        inside, outside = np.append(np.flatnonzero(taken), -1), np.append(np.flatnonzero(~taken), -1)
        leave, take = np.where(inside < 0, 0, words[inside]), np.where(outside < 0, 0, words[outside])
        order = np.argsort(take, kind="stable")
        at = np.searchsorted(take[order], leave + gap)
        choices = np.stack([order[np.maximum(at - 1, 0)], order[np.minimum(at, len(order) - 1)]])
        left = np.abs(gap - (take[choices] - leave))
        side, i = np.unravel_index(left.argmin(), left.shape)
        if left[side, i] >= abs(gap):
            return abs(gap)
        j = choices[side, i]
        gap -= take[j] - leave[i]
        if inside[i] >= 0:
            taken[inside[i]] = False
        if outside[j] >= 0:
            taken[outside[j]] = True


def land(chances: list[float], words: list[int]) -> list[float]:
    """Round the open chances so that the words come close to what was expected.

    Documents are swapped to make up for the rounding. Where that isn't enough, a large document is on
    the wrong side: the largest are tried both ways.
    """
    words, wanted = np.array(words, np.int64), float(np.dot(chances, words))
    first = np.array(chances) > 0.5
    best = first.copy()
    off = _swap(best, words, wanted)
    if off > NEAR * wanted:
        largest = np.argsort(-words, kind="stable")[:TRIED]
        for n in range(2 ** len(largest)):
            other = first.copy()
            other[largest] = [n >> k & 1 for k in range(len(largest))]
            now = _swap(other, words, wanted)
            if now < off:
                best, off = other, now
    return best.astype(float).tolist()


def settle(chances: list[float], words: list[int], documents: list[int], rng: random.Random) -> list[float]:
    """Move the chances to 0 or 1: three open ones at a time until one settles. Two at most stay open."""
    chances, active = list(chances), []

    def is_open(i: int) -> bool:
        if SETTLED < chances[i] < 1 - SETTLED:
            return True
        chances[i] = float(round(chances[i]))
        return False

    for i in range(len(chances)):
        if is_open(i):
            active.append(i)
        if len(active) < 3:
            continue
        u = _direction([words[k] for k in active], [documents[k] for k in active])
        up = min((1 - chances[k]) / d if d > 0 else -chances[k] / d for k, d in zip(active, u, strict=True) if d)
        down = min(chances[k] / d if d > 0 else (chances[k] - 1) / d for k, d in zip(active, u, strict=True) if d)
        step = up if rng.random() * (up + down) < down else -down
        for k, d in zip(active, u, strict=True):
            chances[k] += step * d
        active = [k for k in active if is_open(k)]
    return chances


def _settle_block(seed: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "id"], ascending=[False, True], na_position="first")
        rng = random.Random(f"{seed}:{block['block'].iloc[0]}:{len(block)}")
        last = bool(block["last"].iloc[0])
        chances, words, documents = block["chance"].tolist(), (block["size"] * block["n"]).tolist(), block["n"].tolist()
        now = [i for i in range(len(block)) if last or i % max(4, len(block) // OPEN)]
        settled = settle([chances[i] for i in now], [words[i] for i in now], [documents[i] for i in now], rng)
        for i, chance in zip(now, settled, strict=True):
            chances[i] = chance
        block["chance"] = land(chances, words) if last else chances
        return block[["id", "source", "size", "n", "chance"]]
    return run


def _passes(units: DataFrame, seed: int, block_documents: int) -> Iterator[DataFrame]:
    """The settled units of each pass. A pass leaves few open units of a block, the last one none."""
    spark, run, k = units.sparkSession, new_run_dir(units.sparkSession, "mixing"), 0
    while True:
        blocks = units.groupBy(F.col("source").alias("s")).agg(
            F.ceil(F.count("*") / block_documents).cast("int").alias("blocks"))
        dealt = units.join(blocks, F.col("source").eqNullSafe(F.col("s"))).select(
            "id", "source", "size", "n", "chance", (F.col("blocks") == 1).alias("last"),
            F.pmod(F.xxhash64("id", "size", F.lit(seed + k)), "blocks").alias("block"))
        dealt.groupBy("source", "block").applyInPandas(_settle_block(seed + k), units.schema).write.parquet(f"{run}/{k}")
        done = spark.read.parquet(f"{run}/{k}")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        yield done.filter(~is_open)
        units, k = done.filter(is_open), k + 1
        if units.isEmpty():
            return


def _rate(target: str, source_size: str, max_copies: int) -> Column:
    """How often the mix takes each word of a source; a source without words is not taken."""
    return F.least(F.coalesce(F.try_divide(target, source_size), F.lit(0.0)), F.lit(float(max_copies)))


def mix_sources(docs: DataFrame, size_col: str = "size", id_col: str = "doc_id", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0,
                block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Every input row with ``source_size``, ``target`` and ``copies``, how often the mix takes it.

    The same rows and seed give the same copies. Rows that agree in id, source and size can't be told
    apart and get the same number of copies; null is a source and an id like any other. Sources
    without words are left out. An empty table gives an empty result. Input columns named like an
    output give way to it. Sizes must not be null.
    """
    spark = docs.sparkSession
    keys = {"id": id_col, "source": source_col, "size": size_col}
    rows = docs.select(*[docs[f"`{c}`"].alias(k) for k, c in keys.items()])
    path = f"{new_run_dir(spark, 'mixing-targets')}/targets"
    source_targets(rows, weights, max_copies).write.parquet(path)
    targets = spark.read.parquet(path)
    rate = _rate("target", "source_size", max_copies)
    rates = targets.select(F.col("source").alias("s"), rate.alias("rate"))
    units = (rows.groupBy("id", "source", "size").agg(F.count("*").alias("n"))
             .join(rates, F.col("source").eqNullSafe(F.col("s")))
             .select("id", "source", "size", "n", (F.col("rate") - F.floor("rate")).alias("chance")))
    settled = None
    for part in _passes(units, seed, block_documents):
        settled = part if settled is None else settled.union(part)
    same = lambda k: F.col(f"row.`{keys[k]}`").eqNullSafe(F.col(f"unit.{k}"))
    whole = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    # Merged, as a table with a row for each document takes many times its file's size when it is broadcast.
    joined = (whole.join(settled.select(F.struct("id", "source", "size", "chance").alias("unit")).hint("merge"),
                         same("id") & same("source") & same("size"))
              .join(targets.select(F.struct("*").alias("t")), F.col("unit.source").eqNullSafe(F.col("t.source"))))
    copies = F.floor(_rate("t.target", "t.source_size", max_copies))
    results = {"source_size": F.col("t.source_size"), "target": F.col("t.target"),
               "copies": (copies + F.col("unit.chance")).cast("int")}
    return joined.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c.lower() not in results],
                         *[value.alias(name) for name, value in results.items()])
