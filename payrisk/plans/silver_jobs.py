"""Bronze -> silver jobs over a lake folder."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk import schemas
from payrisk.operators import cleaning, scoring
from payrisk.session import new_run_dir
from payrisk.sources import lake


def load_bronze(spark: SparkSession, lake_dir: str) -> DataFrame:
    return lake.read_table(spark, lake_dir, "card_txns")


def load_silver(spark: SparkSession, lake_dir: str, now=None, columns: tuple = cleaning.BRONZE_OUTPUT) -> DataFrame:
    """Silver computed on the fly from the landed bronze table (lazy), with the ``columns`` needed."""
    return cleaning.bronze_to_silver(load_bronze(spark, lake_dir), now=now, columns=columns)


def dedup_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return cleaning.deduplicate(load_bronze(spark, lake_dir))


def split_required(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mark every raw row valid or not and store the quarantined rows in their own folder."""
    marked = cleaning.split_required(load_bronze(spark, lake_dir))
    out_dir = out_dir or new_run_dir(spark, "split_required")
    write_quarantine(marked.filter(~F.col("is_valid")).drop("is_valid"), f"{out_dir}/quarantine")
    return marked


def write_quarantine(rows: DataFrame, path: str) -> bool:
    """Store rejected rows unmodified when there are any; returns whether a folder was written."""
    if rows.isEmpty():
        return False
    rows.write.mode("overwrite").parquet(path)
    return True


def clean_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return cleaning.cast_and_clean(load_bronze(spark, lake_dir), keep_landed_at=True)


def stage_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return cleaning.stage_counts(load_bronze(spark, lake_dir))


@dataclass
class SilverRun:
    silver_path: str
    quarantine_path: str | None
    counts: dict


def run_bronze_to_silver(spark: SparkSession, bronze: DataFrame, silver_path: str,
                         quarantine_path: str, now=None, work_path: str | None = None) -> SilverRun:
    """The daily silver job: deduplicate, validate, quarantine, clean, write by day.

    The deduplicated frame feeds both the silver and the quarantine write, so it is written
    once as a Parquet work table next to the outputs (``work_path``) and read back: the
    lineage is cut, nothing is recomputed, and the stage counts come from one small aggregate
    over that table. Only the days present in this run are replaced in silver.
    """
    work_path = work_path or f"{silver_path.rstrip('/')}_work/deduplicated"
    build = cleaning.build_silver(bronze, now=now)
    build.deduplicated.write.mode("overwrite").option("compression", lake.COMPRESSION).parquet(work_path)
    dedup = spark.read.parquet(work_path)
    silver = cleaning.silver_from_deduplicated(dedup, now=now)
    lake.write_table(silver, silver_path, partition_by=("transaction_date",), dynamic=True)
    wrote_q = write_quarantine(cleaning.quarantine_from_deduplicated(dedup), quarantine_path)
    stats = dedup.agg(F.count(F.lit(1)).alias("n"), F.count_if("_valid").alias("valid")).first()
    counts = {
        "bronze_rows": bronze.count(),
        "deduplicated_rows": stats["n"],
        "valid_rows": stats["valid"],
        "quarantined_rows": stats["n"] - stats["valid"],
        "silver_rows": stats["valid"],
    }
    return SilverRun(silver_path, quarantine_path if wrote_q else None, counts)


def write_stage_counts(spark: SparkSession, counts: dict, path: str) -> None:
    """Append the stage counts of a run to a small report table (job log and monitoring)."""
    cols = ["bronze_rows", "deduplicated_rows", "valid_rows", "quarantined_rows", "silver_rows"]
    row = spark.createDataFrame([tuple(int(counts[c]) for c in cols)],
                                ", ".join(f"{c} bigint" for c in cols))
    row.withColumn("run_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)


def bronze_to_silver(spark: SparkSession, lake_dir: str, out_dir: str | None = None,
                     bronze_format: str = "parquet") -> DataFrame:
    """Run the silver job into ``out_dir`` (a fresh run folder by default) and return silver.

    JSON lines that can't be read are stored as text under ``unreadable``.
    """
    out_dir = out_dir or new_run_dir(spark, "bronze_to_silver")
    path = lake.table_path(lake_dir, "card_txns")
    bronze = lake.read_bronze(spark, path, bronze_format)
    if bronze_format == "json":
        write_quarantine(lake.read_delivered_json(spark, path).filter("corrupt_text is not null").select("corrupt_text"),
                         f"{out_dir}/unreadable")
    run = run_bronze_to_silver(spark, bronze, f"{out_dir}/silver", f"{out_dir}/quarantine")
    write_stage_counts(spark, run.counts, f"{out_dir}/stage_counts")
    return read_silver(spark, run.silver_path)


def ingest_delivered_records(texts: DataFrame, out_dir: str) -> DataFrame:
    """Add delivered JSON records (column ``text``) to the bronze table in ``out_dir``, and the text of those
    that can't be read to its quarantine; returns what this call added."""
    spark = texts.sparkSession
    work = f"{out_dir}/_delivered/{uuid.uuid4().hex[:12]}"  # read once for both tables
    scoring.typed_records(texts, dict(schemas.BRONZE_FIELDS)).write.parquet(work)
    records = spark.read.parquet(work)
    records.filter("corrupt_text is null").drop("corrupt_text").write.mode("append").parquet(f"{out_dir}/bronze")
    records.filter("corrupt_text is not null").select("corrupt_text").write.mode("append").parquet(f"{out_dir}/quarantine")
    return records


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(schemas.SILVER).parquet(path)
    return df.select(*schemas.SILVER_COLUMNS)


# Reference SQL (DuckDB dialect) used by the tests to check the Spark plans. ``SILVER_CTES``
# is a WITH-list ending in ``dedup`` (one row per id) and ``silver`` (the cleaned valid rows).
SILVER_CTES = r"""
parsed AS (
  SELECT *, CASE WHEN regexp_matches(transaction_ts,
      '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?$')
    THEN TRY_CAST(replace(regexp_replace(transaction_ts, '(Z|\+00:00)$', ''), ' ', 'T') AS TIMESTAMP)
    END AS pts
  FROM card_txns),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY pts ASC NULLS LAST, landed_at ASC, amount_usd ASC NULLS LAST,
        transaction_ts NULLS LAST, merchant_id NULLS LAST, card_token NULLS LAST,
        amount_usd NULLS LAST, currency_code NULLS LAST, transaction_type NULLS LAST,
        channel NULLS LAST, country_code NULLS LAST, fraud_score NULLS LAST,
        fraud_decision NULLS LAST, is_fraudulent NULLS LAST,
        processing_latency_ms NULLS LAST, landed_at NULLS LAST) AS rn FROM parsed)
  WHERE rn = 1),
silver AS (
  SELECT transaction_id, pts AS transaction_ts, merchant_id, card_token,
    CASE WHEN amount_usd < 0 THEN 0.0 ELSE amount_usd END AS amount_usd,
    coalesce(currency_code, 'USD') AS currency_code, transaction_type,
    lower(trim(channel, ' ')) AS channel, country_code, fraud_score, fraud_decision, is_fraudulent,
    coalesce(processing_latency_ms, 0) AS processing_latency_ms,
    CAST(pts AS DATE) AS transaction_date
  FROM dedup
  WHERE transaction_id IS NOT NULL AND pts IS NOT NULL AND merchant_id IS NOT NULL
    AND card_token IS NOT NULL AND amount_usd IS NOT NULL)
"""

DEDUPLICATED_TRANSACTIONS_SQL = "WITH " + SILVER_CTES + """
SELECT transaction_id, transaction_ts, merchant_id, card_token, amount_usd, currency_code,
  transaction_type, channel, country_code, fraud_score, fraud_decision, is_fraudulent,
  processing_latency_ms, landed_at FROM dedup"""

STAGE_COUNTS_SQL = "WITH " + SILVER_CTES + """
SELECT (SELECT count(*) FROM card_txns) AS bronze_rows,
  (SELECT count(*) FROM dedup) AS deduplicated_rows,
  (SELECT count(*) FROM silver) AS valid_rows,
  (SELECT count(*) FROM dedup) - (SELECT count(*) FROM silver) AS quarantined_rows,
  (SELECT count(*) FROM silver) AS silver_rows"""

REQUIRED_SPLIT_SQL = """
SELECT transaction_id, transaction_ts, merchant_id, card_token, amount_usd, currency_code,
  transaction_type, channel, country_code, fraud_score, fraud_decision, is_fraudulent,
  processing_latency_ms, landed_at,
  (transaction_id IS NOT NULL AND transaction_ts IS NOT NULL AND merchant_id IS NOT NULL
   AND card_token IS NOT NULL AND amount_usd IS NOT NULL) AS is_valid
FROM card_txns"""

SILVER_TRANSACTIONS_SQL = "WITH " + SILVER_CTES + """
SELECT transaction_id, transaction_ts, merchant_id, card_token, amount_usd, currency_code,
  transaction_type, channel, country_code, fraud_score, fraud_decision, is_fraudulent,
  processing_latency_ms, transaction_date FROM silver"""
