"""The daily batch in one session: check input, build silver, gate, build gold, gate, load
the warehouse and refresh the views. Each stage reads what the previous one wrote, which
also cuts the lineage between stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import quality
from payrisk.plans import gold_jobs, quality_jobs, silver_jobs, warehouse_jobs
from payrisk.session import new_run_dir
from payrisk.sources import lake


class MissingInput(RuntimeError):
    """Raised when the landed bronze table holds no rows."""


def daily_fraud_run(spark: SparkSession, lake_dir: str, out_dir: str | None = None,
                    as_of=warehouse_jobs.DEFAULT_AS_OF) -> DataFrame:
    """Run the whole daily batch into ``out_dir`` and return this run's quality report.

    The report (stage, check result columns) is appended to ``out_dir/quality_reports``
    before a gate can halt the run, so a halted run still leaves its evidence.
    """
    out_dir = out_dir or new_run_dir(spark, "daily_fraud_run")
    bronze = lake.read_table(spark, lake_dir, "card_txns")
    if bronze.isEmpty():
        raise MissingInput(f"no landed transactions under {lake_dir}")
    chargebacks = lake.read_table(spark, lake_dir, "chargebacks")
    merchants = lake.read_table(spark, lake_dir, "merchants")
    reports = f"{out_dir}/quality_reports"

    run = silver_jobs.run_bronze_to_silver(spark, bronze, f"{out_dir}/silver", f"{out_dir}/quarantine")
    silver_jobs.write_stage_counts(spark, run.counts, f"{out_dir}/stage_counts")
    silver = silver_jobs.read_silver(spark, run.silver_path)

    silver_rows = quality_jobs.store_and_gate(
        quality.silver_quality_suite(silver).select(F.lit("silver").alias("stage"), "*"), reports)

    gold_jobs.build_gold(silver, f"{out_dir}/gold")
    kpi = gold_jobs.read_gold(spark, f"{out_dir}/gold", "kpi_daily")
    profiles = gold_jobs.read_gold(spark, f"{out_dir}/gold", "merchant_risk_profiles")
    gold_rows = quality_jobs.store_and_gate(
        quality.gold_quality_suite(kpi, profiles).select(F.lit("gold").alias("stage"), "*"), reports)

    warehouse_jobs.daily_load(spark, silver, chargebacks, merchants, f"{out_dir}/warehouse", as_of)
    return silver_rows.unionByName(gold_rows)
