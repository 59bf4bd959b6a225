"""Connected components of a graph given as a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.session import new_run_dir


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node around it.

    With ``larger_only`` just the neighbours above the node move; else just those below, with the
    node itself. Either keeps what is connected connected.
    """
    if larger_only:
        sides = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = sides.join(smallest, "a")
    if larger_only:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (columns ``a``, ``b``), named by its smallest node.

    The number of rounds grows with the logarithm of the longest chain. Each round is written to the
    shared work folder, which cuts lineage and survives lost executors. Links of a node to itself and
    links with a null end are ignored.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{run}/{name}")
        df = spark.read.parquet(f"{run}/{name}")
        return df, tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())

    current, state = stored(links.select("a", "b").filter("a != b").distinct(), "links")
    rounds = 0
    while True:
        rounds += 1
        current, new_state = stored(_to_smallest(_to_smallest(current, True), False), f"round-{rounds}")
        if new_state == state:
            break
        state = new_state
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
