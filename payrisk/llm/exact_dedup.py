"""Exact text deduplication by progressive refinement.

Two texts can only be equal if their lengths are, then the hashes of their first characters, then the
hashes of their whole content. Each step looks only at what the step before left in company, and only
counts travel between them: the full content is hashed where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.text import filled, one_of_each, with_outputs
from payrisk.session import new_run_dir

PREFIX_CHARS = 256


def _keyed(docs: DataFrame, text_col: str) -> DataFrame:
    """The documents as one struct column ``row`` plus ``text_key``, which is equal for equal texts
    only, and ``shares_prefix``, null for texts that have no copy.

    The key of a text alone in its length is that length, of one alone in length and prefix that pair; any
    other key is the hash of the whole text.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "exact-copies")
    text = filled(F.col(f"row.`{text_col}`"))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")).withColumn("text_bytes", F.octet_length(text))

    def in_company(known: DataFrame, keys: list[str]) -> DataFrame:
        """Written, so that Spark knows the table's true size when it picks the join."""
        known.groupBy(*keys).count().filter("count > 1").select(*keys, F.lit(True).alias(f"shares_{keys[-1]}")).write.parquet(f"{run}/{keys[-1]}")
        return spark.read.parquet(f"{run}/{keys[-1]}")

    by_length = rows.join(in_company(rows, ["text_bytes"]), "text_bytes", "left").withColumn(
        "prefix", F.when(F.col("shares_text_bytes"), F.xxhash64(F.substring(text, 1, PREFIX_CHARS))))
    shared = in_company(by_length.filter("prefix is not null"), ["text_bytes", "prefix"])
    return by_length.join(shared, ["text_bytes", "prefix"], "left").select(
        "row", "shares_prefix", F.when(F.col("shares_prefix"), F.sha2(text, 256)).otherwise(F.concat_ws("-", "text_bytes", "prefix")).alias("text_key"))


def mark_exact_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                      outputs: dict[str, Column] | None = None) -> DataFrame:
    """Every input row with ``keep_id``, ``group_size`` and ``kept``.

    Of rows with equal texts the one with the largest id stays; a null text equals an empty one and
    a null id is the smallest. Rows that repeat both text and id are all marked kept, because
    nothing tells them apart; ``drop_exact_copies`` returns one of them. Input columns named like an
    output give way to it. An empty table gives an empty result. ``outputs`` adds further columns,
    as expressions over the input columns; one named like the text takes its place, and the text isn't
    moved.
    """
    keyed = _keyed(docs, text_col)
    groups = keyed.groupBy("text_key").agg(F.max(f"row.`{id_col}`").alias("keep_id"),
                                           F.count("*").alias("group_size"))
    extra = outputs or {}
    rows = with_outputs(docs, extra).columns
    flat = keyed.select("text_key", "row.*")
    flat = flat.select("text_key", F.struct(*[
        (extra[c] if c in extra else F.col(f"`{c}`")).alias(c) for c in rows]).alias("row"))
    joined = flat.join(groups, "text_key")
    results = {"keep_id": F.col("keep_id"), "group_size": F.col("group_size"),
               "kept": F.col(f"row.`{id_col}`").eqNullSafe(F.col("keep_id"))}
    return joined.select(*[F.col(f"row.`{c}`").alias(c) for c in rows if c.lower() not in results],
                         *[value.alias(name) for name, value in results.items()])


def drop_exact_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row for each distinct text, the one with the largest id, with the input's columns. Where that id
    repeats with the text, any one of its rows stays.

    Texts alone in length and prefix aren't moved. Copies collapse before the shuffle, so a text that fills
    a third of the table costs no task more than any other.
    """
    keyed = _keyed(docs, text_col).select("row", F.when(F.col("shares_prefix"), F.col("text_key")).alias("group"))
    return one_of_each(keyed, F.max_by("row", F.struct(f"row.`{id_col}`")))
