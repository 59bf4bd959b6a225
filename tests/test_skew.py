"""Results stay exact when one merchant, one card or the null id holds a large share of rows."""

import pytest
from pyspark.sql import functions as F

from payrisk import schemas
from payrisk.plans import feature_jobs, gold_jobs, silver_jobs
from tests.compare import assert_same


@pytest.fixture(scope="module")
def skewed_lake(spark, tmp_path_factory):
    # Made-up landed transactions: a third of the rows share one merchant and one card, every
    # twentieth row has no id, every fiftieth an empty id, and ids repeat as redeliveries.
    root = str(tmp_path_factory.mktemp("skewed"))
    n = 6000
    i = F.col("id")
    rows = spark.range(n).select(
        (F.timestamp_seconds(F.lit(1719000000) + i * 37)).alias("landed_at"),
        F.when(i % 20 == 0, F.lit(None)).when(i % 50 == 1, F.lit(""))
        .otherwise(F.concat(F.lit("t"), (i % 5000).cast("string"))).alias("transaction_id"),
        F.date_format(F.timestamp_seconds(F.lit(1719000000) + (i % 5000) * 1200), "yyyy-MM-dd HH:mm:ss")
        .alias("transaction_ts"),
        F.when(i % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("M"), (i % 40).cast("string"))).alias("merchant_id"),
        F.when(i % 3 == 0, F.lit("tok_999999_hot")).otherwise(F.concat(F.lit("tok_1_"), (i % 300).cast("string")))
        .alias("card_token"),
        ((i % 97) * 13.5).alias("amount_usd"),
        F.lit("USD").alias("currency_code"), F.lit("purchase").alias("transaction_type"),
        F.element_at(F.array(*[F.lit(c) for c in ("online", "pos", "mobile", "phone")]),
                     (i % 4 + 1).cast("int")).alias("channel"),
        F.lit("US").alias("country_code"), ((i % 100) / 100.0).alias("fraud_score"),
        F.lit("approved").alias("fraud_decision"), ((i % 17) == 0).alias("is_fraudulent"),
        (i % 900).cast("int").alias("processing_latency_ms"))
    rows.select(*[f.name for f in schemas.LANDED_BRONZE.fields]).write.parquet(f"{root}/card_txns.parquet")
    return root


CASES = [
    (silver_jobs.dedup_transactions, silver_jobs.DEDUPLICATED_TRANSACTIONS_SQL),
    (gold_jobs.kpi_daily, gold_jobs.KPI_DAILY_SQL),
    (gold_jobs.merchant_risk_profiles, gold_jobs.MERCHANT_RISK_PROFILES_SQL),
    (feature_jobs.velocity_features, feature_jobs.VELOCITY_SQL),
    (feature_jobs.rolling_merchant_risk, feature_jobs.ROLLING_MERCHANT_RISK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_exact_under_skew(spark, skewed_lake, query, sql):
    assert_same(query(spark, skewed_lake), sql, skewed_lake)


def test_a_single_card_spreads_over_time_blocks(spark):
    """One card makes a payment every second, and at one instant five thousand of them."""
    at = F.timestamp_seconds(F.when(F.col("id") < 15_000, F.col("id")).otherwise(20_000))
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("transaction_id"), F.lit("hot").alias("card_token"), at.alias("transaction_ts"))
    counts = {int(r["transaction_id"]): (r["txn_count_1h"], r["txn_count_7d"]) for r in feature_jobs.features.velocity_features(rows).collect()}
    assert counts == {i: (min(i + 1, 3600), i + 1) if i < 15_000 else (5000, 20_000) for i in range(20_000)}
