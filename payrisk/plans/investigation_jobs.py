"""Queries over a lake folder for fraud analysts and compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import investigation
from payrisk.plans.silver_jobs import SILVER_CTES, load_silver
from payrisk.plans.warehouse_jobs import STAGED_CTES, facts_from_lake
from payrisk.session import new_run_dir
from payrisk.sources.lake import read_table


def time_to_detect(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How long fraud went unnoticed, per day, and what revealed it."""
    path = f"{new_run_dir(spark, 'detections')}/frauds"  # stored, since totals and medians both read them
    investigation.detections(facts_from_lake(spark, lake_dir), read_table(spark, lake_dir, "chargebacks")).write.parquet(path)
    return investigation.time_to_detect(spark.read.parquet(path))


def suspicious_activity_cases(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group frauds into cases and store which transactions belong to each, as evidence."""
    run = out_dir or new_run_dir(spark, "cases")
    facts_from_lake(spark, lake_dir).filter("is_fraudulent").select(
        "transaction_id", "transaction_ts", "card_token", "merchant_id", "amount_usd").write.parquet(f"{run}/frauds")
    investigation.case_members(spark.read.parquet(f"{run}/frauds")).write.parquet(f"{run}/case_members")
    return investigation.suspicious_activity_cases(spark.read.parquet(f"{run}/case_members"))


def fraud_patterns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Combinations of payment traits worth a rule of their own."""
    silver = load_silver(spark, lake_dir, columns=("merchant_id", "card_token", "amount_usd", "transaction_type", "channel", "country_code", "is_fraudulent"))
    return investigation.fraud_patterns(silver, read_table(spark, lake_dir, "merchants"), read_table(spark, lake_dir, "card_bins"))


# ---- expected-result SQL (DuckDB dialect) for the tests ---------------------------------------

TIME_TO_DETECT_SQL = "WITH " + STAGED_CTES + """,
revealed AS (SELECT transaction_id, min(received_at) AS seen FROM chargebacks GROUP BY 1),
frauds AS (
  SELECT f.transaction_date, CASE WHEN fraud_decision IN ('held', 'declined') THEN 1 WHEN seen IS NOT NULL THEN 2 ELSE 3 END AS how,
    processing_latency_ms / 1000 AS latency, greatest(epoch_us(seen) - epoch_us(transaction_ts), 0) / 1e6 AS waited
  FROM facts f LEFT JOIN revealed USING (transaction_id) WHERE is_fraudulent),
timed AS (SELECT transaction_date, how, CASE how WHEN 1 THEN latency WHEN 2 THEN waited END AS s FROM frauds)
SELECT transaction_date, count(*) AS fraud_count, count(*) FILTER (WHERE how = 1) AS caught_live,
  count(*) FILTER (WHERE how = 2) AS caught_by_chargeback, count(*) FILTER (WHERE how = 3) AS undetected,
  avg(s) AS mean_seconds, median(s) AS median_seconds
FROM timed GROUP BY 1"""

# A pattern's parts are those that have null or the same value for each trait.
FRAUD_PATTERNS_SQL = "WITH " + SILVER_CTES + """,
traits AS (
  SELECT coalesce(channel, 'missing') AS channel, coalesce(transaction_type, 'missing') AS transaction_type,
    coalesce(country_code, 'missing') AS country_code, coalesce(m.risk_tier, 'missing') AS merchant_tier,
    coalesce(b.card_type, 'missing') AS card_type,
    CASE WHEN amount_usd <= 200 THEN '0-200' WHEN amount_usd <= 500 THEN '200-500' WHEN amount_usd <= 2000 THEN '500-2000'
      ELSE '2000+' END AS amount_band, is_fraudulent
  FROM silver s LEFT JOIN merchants m ON s.merchant_id = m.merchant_id
  LEFT JOIN card_bins b ON coalesce(split_part(s.card_token, '_', 2), '') = b.bin_prefix
  WHERE is_fraudulent IS NOT NULL),
patterns AS (
  SELECT channel, transaction_type, country_code, merchant_tier, card_type, amount_band, count(*) AS transactions,
    count(*) FILTER (WHERE is_fraudulent) AS fraud_count, count(*) FILTER (WHERE is_fraudulent) / count(*) AS fraud_rate,
    GROUPING_ID(channel, transaction_type, country_code, merchant_tier, card_type, amount_band) AS opened
  FROM traits GROUP BY CUBE (channel, transaction_type, country_code, merchant_tier, card_type, amount_band)
  HAVING count(*) >= 100)
SELECT * EXCLUDE (opened) FROM patterns p WHERE opened < 63 AND NOT EXISTS (
  SELECT 1 FROM patterns q WHERE q.opened > p.opened AND q.fraud_rate >= p.fraud_rate
    AND (q.channel IS NULL OR q.channel = p.channel) AND (q.transaction_type IS NULL OR q.transaction_type = p.transaction_type)
    AND (q.country_code IS NULL OR q.country_code = p.country_code) AND (q.merchant_tier IS NULL OR q.merchant_tier = p.merchant_tier)
    AND (q.card_type IS NULL OR q.card_type = p.card_type) AND (q.amount_band IS NULL OR q.amount_band = p.amount_band))"""
