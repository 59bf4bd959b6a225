"""Column expressions shared by the operators on embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers; false for a null vector."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def common_length(vectors: DataFrame, vector_col: str) -> int:
    """The length that most finite vectors have, the longer one of a tie; 0 if there are none."""
    vector = vectors[f"`{vector_col}`"]
    lengths = vectors.filter(is_finite(vector)).groupBy(F.size(vector).alias("length")).count()
    row = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return row["length"] if row else 0
