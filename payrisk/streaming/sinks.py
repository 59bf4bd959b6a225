"""Idempotent per-micro-batch writes for ``foreachBatch`` sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "micro_batch"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple = (), above: tuple = ()) -> None:
    """Write one micro-batch's rows under ``path/micro_batch=<id>``, replacing any earlier
    attempt of the same batch (dynamic partition overwrite), so replays never duplicate. Folders of the
    columns ``above`` hold those of the micro-batches, the ones of ``partition_by`` lie in them."""
    out = df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*above, BATCH_COLUMN, *partition_by).parquet(path))
