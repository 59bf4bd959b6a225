"""Gold tables and their headline summaries over a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import cleaning, gold
from payrisk.plans.silver_jobs import SILVER_CTES, load_bronze, load_silver
from payrisk.session import new_run_dir
from payrisk.sources import lake

GOLD_TABLES = ("fraud_summary_daily", "merchant_risk_profiles", "kpi_daily")

# The transaction columns that each table is made of.
KPI_COLUMNS = ("amount_usd", "is_fraudulent", "fraud_score", "processing_latency_ms")
PROFILE_COLUMNS = ("merchant_id", "card_token", "amount_usd", "is_fraudulent", "fraud_score")


def _stored(spark: SparkSession, table: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Overwrite a gold table and return what was written."""
    path = f"{out_dir or new_run_dir(spark, 'gold')}/{name}"
    lake.write_table(table, path)
    return spark.read.parquet(path)


def fraud_summary_daily(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    return _stored(spark, gold.fraud_summary_daily(load_silver(spark, lake_dir, columns=("merchant_id", "channel", "amount_usd", "is_fraudulent", "fraud_score", "fraud_decision", "processing_latency_ms"))), "fraud_summary_daily", out_dir)


def merchant_risk_profiles(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    return _stored(spark, gold.merchant_risk_profiles(load_silver(spark, lake_dir, columns=PROFILE_COLUMNS)), "merchant_risk_profiles", out_dir)


def kpi_daily(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    return _stored(spark, gold.kpi_daily(load_silver(spark, lake_dir, columns=KPI_COLUMNS)), "kpi_daily", out_dir)


def kpi_restatements(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What late data changed in the figures that were reported for each day."""
    first = cleaning.silver_at_first_run(load_bronze(spark, lake_dir), columns=KPI_COLUMNS)
    return gold.kpi_restatements(gold.kpi_daily(first), gold.kpi_daily(load_silver(spark, lake_dir, columns=KPI_COLUMNS)))


def kpi_overview(spark: SparkSession, lake_dir: str) -> DataFrame:
    return gold.kpi_overview(gold.kpi_daily(load_silver(spark, lake_dir, columns=KPI_COLUMNS)))


def label_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    return gold.label_profile(load_silver(spark, lake_dir, columns=("amount_usd", "is_fraudulent")))


def build_gold(silver: DataFrame, gold_root: str) -> DataFrame:
    """Write the three gold tables (each replacing its previous contents) and return one row
    per table with its row count, read back from the written files' footers."""
    spark = silver.sparkSession
    builders = {
        "fraud_summary_daily": gold.fraud_summary_daily,
        "merchant_risk_profiles": gold.merchant_risk_profiles,
        "kpi_daily": gold.kpi_daily,
    }
    counts = []
    for name, build in builders.items():
        path = f"{gold_root.rstrip('/')}/{name}"
        lake.write_table(build(silver), path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def gold_build(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build silver, then the three gold tables, in a fresh run folder; report row counts."""
    from payrisk.plans.silver_jobs import run_bronze_to_silver, read_silver
    out_dir = out_dir or new_run_dir(spark, "gold_build")
    run = run_bronze_to_silver(spark, lake.read_table(spark, lake_dir, "card_txns"),
                               f"{out_dir}/silver", f"{out_dir}/quarantine")
    return build_gold(read_silver(spark, run.silver_path), f"{out_dir}/gold")


def read_gold(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{gold_root.rstrip('/')}/{name}")


# Reference SQL (DuckDB dialect) for the tests.
KPI_DAILY_SQL = "WITH " + SILVER_CTES + """,
k AS (
  SELECT transaction_date, count(*) AS total_transactions, sum(amount_usd) AS total_volume,
    count(*) FILTER (WHERE is_fraudulent) AS actual_fraud_count,
    count(*) FILTER (WHERE fraud_score > 0.45 AND is_fraudulent) AS detected_fraud_count,
    count(*) FILTER (WHERE fraud_score > 0.45 AND NOT is_fraudulent) AS false_positive_count,
    count(*) FILTER (WHERE fraud_score > 0.45) AS total_flagged,
    avg(fraud_score) AS avg_fraud_score, avg(processing_latency_ms) AS avg_latency_ms
  FROM silver GROUP BY transaction_date)
SELECT *, coalesce(detected_fraud_count / nullif(actual_fraud_count, 0), 0) AS fraud_detection_rate,
  coalesce(false_positive_count / nullif(total_flagged, 0), 0) AS false_positive_rate,
  coalesce(actual_fraud_count / nullif(total_transactions, 0), 0) AS chargeback_rate
FROM k"""

KPI_OVERVIEW_SQL = "WITH kd AS (" + KPI_DAILY_SQL + """)
SELECT count(*) AS days, CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
  sum(total_volume) AS total_volume, avg(fraud_detection_rate) AS avg_detection_rate,
  avg(false_positive_rate) AS avg_false_positive_rate, avg(chargeback_rate) AS avg_chargeback_rate
FROM kd"""

FRAUD_SUMMARY_DAILY_SQL = "WITH " + SILVER_CTES + """
SELECT transaction_date, merchant_id, channel, count(*) AS total_transactions,
  sum(amount_usd) AS total_volume, avg(amount_usd) AS avg_transaction_amount,
  count(*) FILTER (WHERE is_fraudulent) AS fraud_count,
  coalesce(sum(amount_usd) FILTER (WHERE is_fraudulent), 0) AS fraud_volume,
  avg(fraud_score) AS avg_fraud_score,
  count(*) FILTER (WHERE fraud_decision = 'approved') AS approved_count,
  count(*) FILTER (WHERE fraud_decision = 'held') AS held_count,
  count(*) FILTER (WHERE fraud_decision = 'declined') AS declined_count,
  count(*) FILTER (WHERE fraud_score > 0.7) AS high_risk_count,
  avg(processing_latency_ms) AS avg_latency_ms,
  quantile_disc(processing_latency_ms, 0.95) AS p95_latency_ms,
  count(*) FILTER (WHERE is_fraudulent) / count(*) AS fraud_rate,
  count(*) FILTER (WHERE fraud_decision = 'declined') / count(*) AS decline_rate
FROM silver GROUP BY ALL"""

MERCHANT_RISK_PROFILES_SQL = "WITH " + SILVER_CTES + """,
m AS (
  SELECT merchant_id, count(*) AS total_transactions, sum(amount_usd) AS total_volume,
    avg(amount_usd) AS avg_amount, count(*) FILTER (WHERE is_fraudulent) AS fraud_count,
    coalesce(sum(amount_usd) FILTER (WHERE is_fraudulent), 0) AS fraud_volume,
    avg(fraud_score) AS avg_fraud_score, max(fraud_score) AS max_fraud_score,
    count(DISTINCT card_token) AS unique_cards, min(transaction_date) AS first_transaction,
    max(transaction_date) AS last_transaction,
    count(*) FILTER (WHERE is_fraudulent) / count(*) AS fraud_rate
  FROM silver GROUP BY merchant_id)
SELECT *, CASE WHEN fraud_rate >= 0.06 THEN 'critical' WHEN fraud_rate >= 0.04 THEN 'high'
  WHEN fraud_rate >= 0.02 THEN 'medium' ELSE 'low' END AS computed_risk_tier FROM m"""

LABEL_PROFILE_SQL = "WITH " + SILVER_CTES + """
SELECT count(*) AS row_count, count(*) FILTER (WHERE is_fraudulent) / count(*) AS fraud_share,
  sum(amount_usd) AS total_volume FROM silver"""
