import base64
import binascii
import collections
import json

import duckdb
import pytest
from pyspark.sql import functions as F
from payrisk.operators import scoring
from payrisk.plans import scoring_jobs
from tests.compare import assert_same

# (tier, historical rate, channel, amount, expected score, expected decision); amount None is
# a missing amount, which scores as 0.
VECTORS = [
    ("low", 0.01, "pos", 50.0, 0.13, "approved"),
    ("low", 0.01, "pos", None, 0.13, "approved"),
    ("low", 0.01, "online", 100.0, 0.26, "approved"),
    ("medium", 0.03, "pos", 100.0, 0.29, "approved"),
    ("medium", 0.03, "carrier_pigeon", 50.0, 0.34, "approved"),
    ("medium", 0.03, "online", 100.0, 0.42, "approved"),
    ("medium", 0.03, "online", 3000.0, 0.62, "held"),
    ("critical", 0.08, "online", 100.0, 0.73, "held"),
    ("critical", 0.08, "phone", 3000.0, 1.0, "declined"),
    ("medium", 0.03, "online", 200.0, 0.42, "approved"),
    ("medium", 0.03, "online", 500.0, 0.47, "held"),
    ("medium", 0.03, "online", 2000.0, 0.54, "held"),
    ("medium", 0.03, "online", float("nan"), 0.62, "held"),
    ("unknown-tier", 0.0, " ONLINE ", 0.0, 0.25, "approved"),
]


CASES = [
    (scoring_jobs.score_transactions, scoring_jobs.RULE_SCORES_SQL),
    (scoring_jobs.attach_merchant_risk, scoring_jobs.ATTACHED_MERCHANT_RISK_SQL),
    (scoring_jobs.fraud_alerts, scoring_jobs.FRAUD_ALERTS_SQL),
    (scoring_jobs.live_decisions, scoring_jobs.LIVE_DECISIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_expected_sql(spark, request, which, query, sql):
    lake_dir = request.getfixturevalue(which)
    assert_same(query(spark, lake_dir), sql, lake_dir)


def _python_decode(data):
    """Straightforward per-record decoding, used as the brute-force check."""
    if data is None:
        return None
    try:
        raw = base64.b64decode(data, validate=True)
        text = raw.decode("utf-8")
        obj = json.loads(text)
    except (binascii.Error, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    if "amount_usd" in obj:
        a = obj["amount_usd"]
        if a is None or isinstance(a, bool):
            return None
        try:
            amount = float(a)
        except (TypeError, ValueError):
            return None
    else:
        amount = None
    return (obj.get("transaction_id"), obj.get("merchant_id"), obj.get("channel"), amount,
            "amount_usd" in obj)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_decode_events_matches_python(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    rows = duckdb.sql(f"SELECT batch_id, unnest(records).kinesis AS k FROM "
                      f"read_parquet('{lake_dir}/stream_batches.parquet')").fetchall()
    want = {(b, k["sequence_number"]): _python_decode(k["data"]) for b, k in rows}
    got = scoring_jobs.decode_events(spark, lake_dir).collect()
    assert len(got) == len(rows)
    for r in got:
        w = want[(r["batch_id"], r["sequence_number"])]
        if w is None:
            assert r["ok"] is False and r["error"], r
        else:
            assert r["ok"] is True and r["error"] is None, r
            amount = r["amount_usd"]
            assert (r["transaction_id"], r["merchant_id"], r["channel"], r["amount_present"]) == \
                (w[0], w[1], w[2], w[4])
            assert (amount is None and w[3] is None) or amount == pytest.approx(w[3])


def test_batch_counts_cover_every_record(spark, sf01):
    counts = scoring_jobs.scoring_batch_counts(spark, sf01)
    decoded = scoring_jobs.decode_events(spark, sf01)
    per_batch = {r["batch_id"]: (r["p"], r["e"]) for r in decoded.groupBy("batch_id").agg(
        F.count_if("ok").alias("p"), F.count_if(~F.col("ok")).alias("e")).collect()}
    rows = counts.collect()
    assert len(rows) == duckdb.sql(f"SELECT count(*) FROM read_parquet('{sf01}/stream_batches.parquet')").fetchall()[0][0]
    for r in rows:
        assert (r["processed"], r["errors"]) == per_batch.get(r["batch_id"], (0, 0))


def test_decision_records_defaults(spark, sf01):
    recs = scoring_jobs.decision_records(spark, sf01)
    decoded = scoring_jobs.decode_events(spark, sf01).filter("ok")
    assert recs.count() == decoded.count()
    bad = recs.filter(F.col("transaction_id").isNull() | F.col("merchant_id").isNull()
                      | F.col("channel").isNull() | F.col("amount_usd").isNull())
    assert bad.count() == 0
    spans = recs.select((F.col("expires_at") - F.unix_seconds(F.to_timestamp("scored_at")))
                        .alias("d")).distinct().collect()
    assert [r["d"] for r in spans] == [90 * 86400]


def test_payloads_are_read_strictly(spark):
    """Made-up payloads: only a whole JSON object with a whole number counts."""
    good = ['{"amount_usd": 5}', ' {"amount_usd": "64.72"} ', '{"amount_usd": "1e3", "x": {"a": [1]}}', '{}']
    bad = ['{"amount_usd": 5} trailing', '{"amount_usd": 5}]', '{"amount_usd": 5},{"a": 1}', "{'amount_usd': 5}", '[{"a": 1}]', '5', '',
           '{"amount_usd": "64.72d"}', '{"amount_usd": "0x1p3"}', '{"amount_usd": "12,50"}', '{"amount_usd": null}', '{"amount_usd": 5']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(
        "t", F.base64(F.col("t").cast("binary")).alias("data"))
    decoded = scoring.with_payload(rows)
    columns = scoring.decode_columns(F.col("data"), F.col("_b64"), F.col("_text"), F.col("_obj"))
    ok = {r["t"]: r["ok"] for r in decoded.select("t", columns["ok"].alias("ok")).collect()}
    assert ok == {t: t in good for t in good + bad}


def test_time_text_ends_where_the_time_ends(spark):
    parsed = spark.createDataFrame([("2024-01-01T00:00:00Z",), ("2024-01-01T00:00:00Z\n",), ("2024-01-01T00:00:00\n",)], "t string")
    assert [r["ok"] for r in parsed.select(scoring.parse_event_time("t").isNotNull().alias("ok")).collect()] == [True, False, False]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_stored_decisions_match_expected_sql(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    assert_same(scoring_jobs.decision_audit_trail(spark, lake_dir), scoring_jobs.DECISION_TRAIL_SQL, lake_dir)
    assert_same(scoring_jobs.online_offline_drift(spark, lake_dir), scoring_jobs.SCORING_DRIFT_SQL, lake_dir)
