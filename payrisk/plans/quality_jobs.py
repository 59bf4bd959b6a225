"""Data-quality checks and suites over a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import gold, quality
from payrisk.plans.silver_jobs import load_bronze, load_silver
from payrisk.rules import CHANNELS
from payrisk.session import new_run_dir

SILVER = quality.SILVER_TABLE


def check_row_count(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.run_checks(load_silver(spark, lake_dir), [quality.row_count(SILVER, 1000)])


def check_null_rate(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.run_checks(load_silver(spark, lake_dir),
                              [quality.null_rate(SILVER, "fraud_score", 0.05)])


def check_value_range(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.run_checks(load_silver(spark, lake_dir),
                              [quality.value_range(SILVER, "amount_usd", 0.0, 99999.99)])


def check_no_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.run_checks(load_bronze(spark, lake_dir),
                              [quality.no_duplicates("bronze_transactions", "transaction_id")])


def check_valid_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.run_checks(load_silver(spark, lake_dir),
                              [quality.valid_values(SILVER, "channel", CHANNELS)])


def check_freshness(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.run_checks(load_silver(spark, lake_dir),
                              [quality.freshness(SILVER, "transaction_date", 2)])


def silver_quality_suite(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.silver_quality_suite(load_silver(spark, lake_dir))


def gold_quality_suite(spark: SparkSession, lake_dir: str) -> DataFrame:
    silver = load_silver(spark, lake_dir)
    return quality.gold_quality_suite(gold.kpi_daily(silver), gold.merchant_risk_profiles(silver))


def store_and_gate(report: DataFrame, reports_path: str) -> DataFrame:
    """Append a report (``stage`` and the check result columns) to the stored reports, then stop the
    run if a critical check failed. Returns the stored rows.

    The checks run once: a report has a row for each check, so its rows are held here.
    """
    rows = report.sparkSession.createDataFrame(report.collect(), report.schema)
    rows.write.mode("append").parquet(reports_path)
    if quality.quality_gate(rows).first()["halt"]:
        failed = rows.filter(~F.col("passed") & (F.col("severity") == quality.CRITICAL)).collect()
        raise quality.QualityGateFailed(
            "checks failed: " + ", ".join(f"{r['stage']} {r['name']}" for r in failed))
    return rows


def quality_gate(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all checks, store their report, stop if a critical one failed, else return the summary."""
    report = silver_quality_suite(spark, lake_dir).select(F.lit("silver").alias("stage"), "*").unionByName(
        gold_quality_suite(spark, lake_dir).select(F.lit("gold").alias("stage"), "*"))
    return quality.quality_gate(
        store_and_gate(report, f"{out_dir or new_run_dir(spark, 'quality_gate')}/quality_reports"))
