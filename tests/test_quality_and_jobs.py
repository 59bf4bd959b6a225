import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payrisk import schemas
from payrisk.operators import publishing, quality
from payrisk.plans import (daily_run, gold_jobs, maintenance_jobs, model_jobs, quality_jobs,
                           silver_jobs)
from payrisk.sources import lake
from tests.compare import duck


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_null_rate_on_empty_table_fails_critical(spark):
    empty = spark.createDataFrame([], "x double")
    r = _one(quality.run_checks(empty, [quality.null_rate("t", "x", 0.5)]))
    assert (r["passed"], r["severity"], r["actual_value"], r["threshold"]) == (False, "critical", 0.0, 0.0)


def test_null_rate_counts_nan_as_present(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.0,), (2.0,)], "x double")
    r = _one(quality.run_checks(df, [quality.null_rate("t", "x", 0.2)]))
    assert (r["passed"], r["severity"], r["actual_value"]) == (False, "warning", 0.25)


def test_range_nan_fails_and_all_null_passes(spark):
    nan = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    r = _one(quality.run_checks(nan, [quality.value_range("t", "x", 0.0, 10.0)]))
    assert r["passed"] is False and math.isnan(r["actual_value"])
    nulls = spark.createDataFrame([(None,), (None,)], "x double")
    r = _one(quality.run_checks(nulls, [quality.value_range("t", "x", 0.0, 10.0)]))
    assert (r["passed"], r["actual_value"], r["threshold"]) == (True, 0.0, 10.0)


def test_unique_counts_nulls_as_one_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("",)], "k string")
    r = _one(quality.run_checks(df, [quality.no_duplicates("t", "k")]))
    assert (r["name"], r["passed"], r["actual_value"]) == ("t_k_unique", False, 2.0)


def test_valid_values_counts_distinct_bad_values(spark):
    df = spark.createDataFrame([("pos",), ("POS",), ("POS",), ("web",), (None,)], "c string")
    r = _one(quality.run_checks(df, [quality.valid_values("t", "c", ("pos", "online"))]))
    assert (r["passed"], r["actual_value"]) == (False, 2.0)
    assert "POS" in r["details"] and "web" in r["details"]


def test_freshness_without_dates_fails(spark):
    df = spark.createDataFrame([(None,)], "d date")
    r = _one(quality.run_checks(df, [quality.freshness("t", "d")]))
    assert (r["passed"], r["severity"], r["actual_value"], r["threshold"]) == (False, "critical", 0.0, 0.0)


def test_silver_suite_values(spark, sf01):
    report = {r["name"]: r for r in quality_jobs.silver_quality_suite(spark, sf01).collect()}
    assert len(report) == 11
    con = duck(sf01)
    n, nulls, mx, bad = con.execute(
        "WITH " + silver_jobs.SILVER_CTES + " SELECT count(*), count(*) FILTER (WHERE fraud_score IS NULL), "
        "max(amount_usd), count(DISTINCT channel) FILTER (WHERE channel NOT IN ('online','pos','mobile','phone')) "
        "FROM silver").fetchall()[0]
    assert report["silver_transactions_row_count"]["actual_value"] == n
    assert report["silver_transactions_fraud_score_nulls"]["actual_value"] == pytest.approx(nulls / n)
    assert report["silver_transactions_amount_usd_range"]["actual_value"] == pytest.approx(mx)
    assert report["silver_transactions_channel_valid_values"]["actual_value"] == bad
    gate = _one(quality_jobs.quality_gate(spark, sf01))
    assert gate["total_checks"] == 17 and gate["halt"] is False


def test_gold_build_reports_row_counts(spark, sf01):
    counts = {r["table_name"]: r["row_count"] for r in gold_jobs.gold_build(spark, sf01).collect()}
    silver = silver_jobs.load_silver(spark, sf01)
    assert counts["kpi_daily"] == silver.select("transaction_date").distinct().count()
    assert counts["merchant_risk_profiles"] == silver.select("merchant_id").distinct().count()
    assert counts["fraud_summary_daily"] == silver.select("transaction_date", "merchant_id", "channel").distinct().count()


def test_bronze_to_silver_job_reports_counts(spark, sf01, tmp_path):
    bronze = lake.read_table(spark, sf01, "card_txns")
    run = silver_jobs.run_bronze_to_silver(spark, bronze, str(tmp_path / "s"), str(tmp_path / "q"))
    stage = _one(silver_jobs.stage_counts(spark, sf01)).asDict()
    assert run.counts == stage
    assert spark.read.parquet(str(tmp_path / "q")).count() == stage["quarantined_rows"]


def test_daily_run_halts_on_critical_failure(spark, tmp_path):
    # Made-up tiny bronze table: far below the 1000-row minimum of the silver suite.
    rows = [("2024-01-01 00:00:00", "t1", "2024-01-01T00:00:00", "M1", "tok_1_a", 1.0, "USD",
             "purchase", "pos", "US", 0.1, "approved", False, 10)]
    lake_dir = str(tmp_path / "lake")
    df = spark.createDataFrame(rows, "landed_at string, transaction_id string, transaction_ts string, "
                                     "merchant_id string, card_token string, amount_usd double, currency_code string, "
                                     "transaction_type string, channel string, country_code string, fraud_score double, "
                                     "fraud_decision string, is_fraudulent boolean, processing_latency_ms int") \
        .withColumn("landed_at", F.to_timestamp("landed_at"))
    df.write.parquet(f"{lake_dir}/card_txns.parquet")
    spark.createDataFrame([], schemas.CHARGEBACKS).write.parquet(f"{lake_dir}/chargebacks.parquet")
    spark.createDataFrame([], schemas.MERCHANTS).write.parquet(f"{lake_dir}/merchants.parquet")
    out = str(tmp_path / "run")
    with pytest.raises(quality.QualityGateFailed):
        daily_run.daily_fraud_run(spark, lake_dir, out_dir=out)
    stored = spark.read.parquet(f"{out}/quality_reports")
    assert stored.count() == 11 and stored.filter("stage = 'silver'").count() == 11


def test_publish_events_round_trip(spark, sf01):
    msgs = {r["transaction_id"]: r for r in maintenance_jobs.publish_events(spark, sf01).collect()}
    silver = silver_jobs.load_silver(spark, sf01).collect()
    assert len(msgs) == len(silver)
    for row in silver[:2000]:
        m = msgs[row["transaction_id"]]
        payload = json.loads(m["payload"])
        assert set(payload) == set(schemas.SILVER_COLUMNS)
        assert m["partition_key"] == (row["merchant_id"] if row["merchant_id"] is not None else "unknown")
        for c in ("transaction_id", "merchant_id", "card_token", "channel", "is_fraudulent",
                  "processing_latency_ms"):
            assert payload[c] == row[c]
        assert payload["transaction_date"] == row["transaction_date"].isoformat()
        assert payload["transaction_ts"] == row["transaction_ts"].isoformat()


def test_compaction_keeps_every_row(spark, sf01):
    out = maintenance_jobs.compact_partitions(spark, sf01)
    src = lake.read_table(spark, sf01, "card_txns").select(*out.columns)
    assert out.count() == src.count()
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_seed_profiles_round_rates(spark, sf01):
    prof = {r["merchant_id"]: r for r in maintenance_jobs.seed_merchant_profiles(spark, sf01).collect()}
    raw = lake.read_table(spark, sf01, "merchants").collect()
    assert len(prof) == len(raw)
    for r in raw:
        p = prof[r["merchant_id"]]
        for c in ("base_fraud_rate", "historical_fraud_rate"):
            assert (p[c] is None) == (r[c] is None)
            if r[c] is not None:
                assert p[c] == pytest.approx(round(r[c], 6), abs=1e-12)


def test_a_busy_merchant_spans_neighbouring_files_in_order(spark, tmp_path):
    """The messages are made up for the test: two in three belong to one merchant."""
    rows = spark.range(30_000).select(F.concat(F.lit("t"), "id").alias("transaction_id"), F.when(F.col("id") % 3 > 0, F.lit("HOT")).otherwise(
        F.concat(F.lit("M"), (F.col("id") % 50).cast("string"))).alias("merchant_id"), F.timestamp_seconds(F.col("id") * 7919 % 30_011).alias("transaction_ts"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        publishing.publish_ordered(publishing.encode_events(rows.repartition(5)), str(tmp_path / "messages"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files, replayed = sorted((tmp_path / "messages").glob("*.parquet")), []
    holds = []
    for file in files:
        table = pq.read_table(file)
        holds.append("HOT" in table["partition_key"].to_pylist())
        replayed += [(key, order["transaction_ts"]) for key, order in zip(table["partition_key"].to_pylist(), table["_order"].to_pylist())]
    assert sum(holds) > 2 and "10" not in "".join(str(int(h)) for h in holds).strip("0")
    assert replayed == sorted(replayed) and len(replayed) == 30_000


def test_conform_schema_flags(spark, sf01):
    got = {(r["batch_id"], r["sequence_number"]): r for r in maintenance_jobs.conform_schema(spark, sf01).collect()}
    assert any("merchant_note" in r["unknown_fields"] for r in got.values())
    assert any(r["type_error"] for r in got.values())
    assert all(r["unknown_fields"] == sorted(r["unknown_fields"]) for r in got.values())


def test_learned_model_beats_rules_on_holdout(spark, sf01, tmp_path):
    out = str(tmp_path / "model")
    probs = model_jobs.learned_fraud_model(spark, sf01, out_dir=out)
    assert probs.count() == silver_jobs.load_silver(spark, sf01).count()
    assert probs.filter((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0
    m = spark.read.parquet(f"{out}/metrics").first()
    assert m["holdout_auc"] >= m["rule_auc"]


def test_model_is_compared_with_stored_rule_scores(spark, sf01, tmp_path, monkeypatch):
    class Reached(Exception):
        pass

    def train(feats, rule_scores, split_date):
        assert sorted(rule_scores.inputFiles()) == sorted(feats.inputFiles())
        raise Reached
    monkeypatch.setattr(model_jobs.model, "train", train)
    with pytest.raises(Reached):
        model_jobs.learned_fraud_model(spark, sf01, out_dir=str(tmp_path))
