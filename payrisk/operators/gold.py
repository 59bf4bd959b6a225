"""Gold aggregates built from silver transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions import risk_tier_for_rate, safe_ratio
from payrisk.rules import GOLD

# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10000



def _is_fraud():
    return F.col("is_fraudulent") == F.lit(True)


def fraud_summary_daily(silver: DataFrame, rules=GOLD) -> DataFrame:
    """Per date, merchant and channel: volume, fraud, decisions, high-risk count, latency."""
    score = F.col("fraud_score")
    agg = silver.groupBy("transaction_date", "merchant_id", "channel").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount_usd").alias("total_volume"),
        F.avg("amount_usd").alias("avg_transaction_amount"),
        F.count_if(_is_fraud()).alias("fraud_count"),
        F.sum(F.when(_is_fraud(), F.col("amount_usd"))).alias("fraud_volume"),
        F.avg(score).alias("avg_fraud_score"),
        F.count_if(F.col("fraud_decision") == "approved").alias("approved_count"),
        F.count_if(F.col("fraud_decision") == "held").alias("held_count"),
        F.count_if(F.col("fraud_decision") == "declined").alias("declined_count"),
        F.count_if(score > rules.high_risk_above).alias("high_risk_count"),
        F.avg("processing_latency_ms").alias("avg_latency_ms"),
        F.percentile_approx("processing_latency_ms", 0.95, PERCENTILE_ACCURACY)
        .cast("int").alias("p95_latency_ms"),
    )
    return agg.withColumns({
        "fraud_volume": F.coalesce("fraud_volume", F.lit(0.0)),
        "fraud_rate": safe_ratio(F.col("fraud_count"), F.col("total_transactions")),
        "decline_rate": safe_ratio(F.col("declined_count"), F.col("total_transactions")),
    })


def merchant_risk_profiles(silver: DataFrame, rules=GOLD) -> DataFrame:
    """Lifetime metrics per merchant id as written, with a computed risk tier.

    ``unique_cards`` is an exact distinct count; Spark plans it as a two-level aggregate keyed
    first by (merchant, card), which spreads a hot merchant over many tasks.
    """
    agg = silver.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount_usd").alias("total_volume"),
        F.avg("amount_usd").alias("avg_amount"),
        F.count_if(_is_fraud()).alias("fraud_count"),
        F.sum(F.when(_is_fraud(), F.col("amount_usd"))).alias("fraud_volume"),
        F.avg("fraud_score").alias("avg_fraud_score"),
        F.max("fraud_score").alias("max_fraud_score"),
        F.count_distinct("card_token").alias("unique_cards"),
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
    )
    rate = safe_ratio(F.col("fraud_count"), F.col("total_transactions"))
    return agg.withColumns({
        "fraud_volume": F.coalesce("fraud_volume", F.lit(0.0)),
        "fraud_rate": rate,
    }).withColumn("computed_risk_tier", risk_tier_for_rate(F.col("fraud_rate"), rules))


def kpi_daily(silver: DataFrame, rules=GOLD) -> DataFrame:
    """Per day: how much fraud the stored score caught (score > 0.45) and how many flags were
    wrong. ``false_positive_rate`` divides by flagged rows, not by legitimate rows."""
    flagged = F.col("fraud_score") > rules.flag_above
    agg = silver.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount_usd").alias("total_volume"),
        F.count_if(_is_fraud()).alias("actual_fraud_count"),
        F.count_if(flagged & _is_fraud()).alias("detected_fraud_count"),
        F.count_if(flagged & (F.col("is_fraudulent") == F.lit(False))).alias("false_positive_count"),
        F.count_if(flagged).alias("total_flagged"),
        F.avg("fraud_score").alias("avg_fraud_score"),
        F.avg("processing_latency_ms").alias("avg_latency_ms"),
    )
    return agg.withColumns({
        "fraud_detection_rate": safe_ratio(F.col("detected_fraud_count"), F.col("actual_fraud_count")),
        "false_positive_rate": safe_ratio(F.col("false_positive_count"), F.col("total_flagged")),
        "chargeback_rate": safe_ratio(F.col("actual_fraud_count"), F.col("total_transactions")),
    })


def kpi_restatements(reported: DataFrame, current: DataFrame) -> DataFrame:
    """Each day's main KPIs as first reported, next to the same day's KPIs now; 0 where a day lacks one."""
    figures = {"transactions": "total_transactions", "volume": "total_volume", "fraud": "actual_fraud_count",
               "detection_rate": "fraud_detection_rate"}
    sides = [kpi.select("transaction_date", *[F.col(source).alias(f"{side}_{name}") for name, source in figures.items()])
             for side, kpi in (("reported", reported), ("current", current))]
    both = sides[0].join(sides[1], "transaction_date", "full")
    return both.select("transaction_date", *[
        F.coalesce(f"{side}_{name}", F.lit(0)).alias(f"{side}_{name}") for name in figures for side in ("reported", "current")])


def kpi_overview(kpi: DataFrame) -> DataFrame:
    """Headline numbers over daily KPI rows; the rates are unweighted means of daily rates."""
    return kpi.agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total_transactions").cast("bigint").alias("total_transactions"),
        F.sum("total_volume").alias("total_volume"),
        F.avg("fraud_detection_rate").alias("avg_detection_rate"),
        F.avg("false_positive_rate").alias("avg_false_positive_rate"),
        F.avg("chargeback_rate").alias("avg_chargeback_rate"),
    )


def label_profile(txns: DataFrame) -> DataFrame:
    """Row count, fraud share (null labels in the denominator) and volume of a dataset."""
    return txns.agg(
        F.count(F.lit(1)).alias("row_count"),
        safe_ratio(F.count_if(_is_fraud()), F.count(F.lit(1))).alias("fraud_share"),
        F.sum("amount_usd").alias("total_volume"),
    )
