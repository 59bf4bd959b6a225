import duckdb
import pytest
from pyspark.sql import functions as F

from payrisk.operators import features
from payrisk.plans import feature_jobs
from tests.compare import assert_same, duck

CASES = [
    (feature_jobs.enrich_transactions, feature_jobs.ENRICHED_TRANSACTIONS_SQL),
    (feature_jobs.velocity_features, feature_jobs.VELOCITY_SQL),
    (feature_jobs.rolling_merchant_risk, feature_jobs.ROLLING_MERCHANT_RISK_SQL),
    (feature_jobs.fraud_by_card_bin, feature_jobs.CARD_BIN_SQL),
    (feature_jobs.match_chargebacks, feature_jobs.MATCHED_CHARGEBACKS_SQL),
    (feature_jobs.threshold_sweep, feature_jobs.THRESHOLD_SWEEP_SQL),
    (feature_jobs.tier_drift, feature_jobs.TIER_DRIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_expected_sql(spark, request, which, query, sql):
    lake_dir = request.getfixturevalue(which)
    assert_same(query(spark, lake_dir), sql, lake_dir)


def test_reprocess_late_window_equals_full_recompute(spark, sf01):
    assert_same(feature_jobs.reprocess_late_window(spark, sf01), feature_jobs.LATE_WINDOW_SQL, sf01)


def test_velocity_chunks_do_not_change_counts(spark, sf01):
    silver = feature_jobs.load_silver(spark, sf01)
    a = features.velocity_features(silver, block_minutes=5).orderBy("transaction_id").collect()
    b = features.velocity_features(silver, block_minutes=600_000).orderBy("transaction_id").collect()
    assert a == b


def test_velocity_window_edges(spark):
    # Made-up card activity: same instant, exactly one hour apart, and one microsecond inside.
    rows = [("a", "c1", "2024-01-01 00:00:00"), ("b", "c1", "2024-01-01 00:00:00"),
            ("c", "c1", "2024-01-01 01:00:00"), ("d", "c1", "2024-01-01 00:59:59.999999"),
            ("e", "c2", "2024-01-08 00:00:00")]
    df = spark.createDataFrame(rows, "transaction_id string, card_token string, t string") \
        .withColumn("transaction_ts", F.to_timestamp("t"))
    got = {r["transaction_id"]: (r["txn_count_1h"], r["txn_count_7d"])
           for r in features.velocity_features(df).collect()}
    assert got == {"a": (2, 2), "b": (2, 2), "d": (3, 3), "c": (2, 4), "e": (1, 1)}


def test_approx_unique_cards_within_bounds(spark, sf01):
    approx = {r[0]: r[1] for r in feature_jobs.approx_unique_cards(spark, sf01).collect()}
    exact = {r["merchant_id"]: r["unique_cards"] for r in
             feature_jobs.gold.merchant_risk_profiles(feature_jobs.load_silver(spark, sf01)).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (1 if n < 100 else 0.05 * n), (k, n, approx[k])


def test_approx_latency_quantiles_rank_error(spark, sf01):
    con = duck(sf01)
    got = {r["transaction_date"]: r for r in feature_jobs.approx_latency_quantiles(spark, sf01).collect()}
    lat = con.execute("WITH " + feature_jobs.SILVER_CTES +
                      " SELECT transaction_date, list(processing_latency_ms ORDER BY processing_latency_ms)"
                      " FROM silver GROUP BY 1").fetchall()
    import math
    for d, values in lat:
        n = len(values)
        for col, p in (("p50_latency_ms", 0.5), ("p95_latency_ms", 0.95), ("p99_latency_ms", 0.99)):
            v = got[d][col]
            exact_rank = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (d, col)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_merchant_version_at_transaction(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    df = feature_jobs.merchant_tier_at_transaction(spark, lake_dir)
    assert_same(df.drop("merchant_sk"), feature_jobs.MERCHANT_TIER_AT_TRANSACTION_SQL, lake_dir)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_scd2_matches_expected_sql(spark, request, which):
    from payrisk.plans import warehouse_jobs
    lake_dir = request.getfixturevalue(which)
    df = warehouse_jobs.scd2_merge(spark, lake_dir)
    assert_same(df.drop("merchant_sk"), feature_jobs.MERCHANT_DIMENSION_SQL, lake_dir)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_merchant_chargeback_rate_daily(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    assert_same(feature_jobs.merchant_chargeback_rate_daily(spark, lake_dir),
                feature_jobs.MERCHANT_CHARGEBACK_RATE_SQL, lake_dir)


def test_velocity_of_one_busy_card(spark):
    """200,000 made-up payments of one card, one a minute, in linear time."""
    from payrisk.operators.features import velocity_features
    rows = spark.range(200_000).select(F.col("id").cast("string").alias("transaction_id"), F.lit("card").alias("card_token"),
                                       F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 60).alias("transaction_ts"))
    counts = [c for c in velocity_features(rows).columns if c not in rows.columns]
    last = velocity_features(rows).agg(F.count("*"), *[F.max(c) for c in counts]).first()
    assert sorted(last) == [60, 24 * 60, 7 * 24 * 60, 200_000]


def test_velocity_moves_each_payment_once(spark):
    """Counts of made-up payments need one shuffle, and other columns come along in it."""
    rows = spark.range(100).select(F.col("id").cast("string").alias("transaction_id"), F.lit("card").alias("card_token"),
                                   F.timestamp_seconds(F.col("id") * 600_000).alias("transaction_ts"), F.col("id").alias("amount"))
    counted = features.velocity_features(rows, keep=("amount",))
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert all(r["transaction_id"] == str(r["amount"]) and r["txn_count_7d"] == min(r["amount"] + 1, 2) for r in counted.collect())
