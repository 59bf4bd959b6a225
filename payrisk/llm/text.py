"""Column expressions shared by the text operators: ASCII-separated words and safe temporary names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a longest run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def filled(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.filter(F.split(filled(text), GAP), lambda word: word != "")


def word_count(text: Column) -> Column:
    return F.regexp_count(filled(text), F.lit(WORD)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def one_of_each(rows: DataFrame, choice: Column) -> DataFrame:
    """The column ``row``, flattened, of all rows without a ``group``, and the ``choice`` of each group.

    Only rows with a group are moved. ``rows`` are read twice.
    """
    chosen = rows.filter("group is not null").groupBy("group").agg(choice.alias("row"))
    return rows.filter("group is null").select("row.*").union(chosen.select("row.*"))


def with_outputs(df: DataFrame, outputs: dict[str, Column]) -> DataFrame:
    """Add the output columns; an input column of the same name gives way to the output."""
    taken = {name.lower() for name in outputs}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken],
                     *[column.alias(name) for name, column in outputs.items()])
