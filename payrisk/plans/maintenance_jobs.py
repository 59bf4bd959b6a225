"""Lookup seeding, event publishing, file compaction and schema conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk import schemas
from payrisk.operators import publishing, scoring
from payrisk.plans.silver_jobs import load_silver
from payrisk.session import new_run_dir
from payrisk.sources import lake

# Target output file size for compaction (inside the 128-256 MB band).
COMPACT_TARGET_BYTES = 192 * 1024 * 1024


def seed_merchant_profiles(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the scorer's merchant lookup and replace the previous one whole."""
    out_dir = out_dir or new_run_dir(spark, "profiles")
    profiles = publishing.merchant_lookup(lake.read_table(spark, lake_dir, "merchants"))
    return spark.read.schema(schemas.MERCHANTS).parquet(
        lake.publish_snapshot(profiles, out_dir, "merchant_profiles"))


def publish_events(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode silver as keyed JSON messages and write them in per-key source order."""
    out_dir = out_dir or new_run_dir(spark, "publish_events")
    messages = publishing.encode_events(load_silver(spark, lake_dir))
    publishing.publish_ordered(messages, f"{out_dir}/messages")
    return spark.read.parquet(f"{out_dir}/messages").select("transaction_id", "partition_key", "payload")


def compact(spark: SparkSession, src: str, dst: str, target_bytes: int = COMPACT_TARGET_BYTES,
            schema=None) -> DataFrame:
    """Rewrite ``src`` as fewer, larger files at ``dst`` without changing a row.

    A rebalance with an advisory partition size of ``target_bytes`` lets adaptive execution
    size the output files; the source is never written to.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction must write to a new path")
    df = (spark.read.schema(schema) if schema else spark.read).parquet(src)
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    try:
        df.hint("rebalance").write.mode("errorifexists").parquet(dst)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    return (spark.read.schema(schema) if schema else spark.read).parquet(dst)


def compact_partitions(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "compact")
    out = compact(spark, lake.table_path(lake_dir, "card_txns"), f"{out_dir}/card_txns",
                  schema=schemas.LANDED_BRONZE)
    cols = [c for c in out.columns if c != "landed_at"] + ["landed_at"]
    return out.select(*cols)


def conform_schema(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report unknown fields per readable record and quarantine records with type errors."""
    out_dir = out_dir or new_run_dir(spark, "conform_schema")
    decoded = scoring.decode_events(lake.read_table(spark, lake_dir, "stream_batches"))
    checked = scoring.conform_schema(decoded).persist()
    checked.filter("type_error").write.mode("overwrite").parquet(f"{out_dir}/type_error_quarantine")
    return checked.select("batch_id", "sequence_number", "unknown_fields", "type_error")
