"""Scoring queries over a lake folder (batch forms; the stream forms live in
``payrisk.streaming``)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import scoring
from payrisk.plans.silver_jobs import SILVER_CTES, load_silver
from payrisk.rules import SCORING
from payrisk.sources import lake

# Clock used by the decision-store view when none is given (end of May 2024, UTC).
DEFAULT_DECISIONS_NOW = _dt.datetime(2024, 6, 1, tzinfo=_dt.timezone.utc)


def decode_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    return scoring.decode_events_report(lake.read_table(spark, lake_dir, "stream_batches"))


def scoring_batch_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return scoring.batch_counts(lake.read_table(spark, lake_dir, "stream_batches"))


def attach_merchant_risk(spark: SparkSession, lake_dir: str) -> DataFrame:
    joined = scoring.attach_merchant_risk(load_silver(spark, lake_dir),
                                          lake.read_table(spark, lake_dir, "merchants"))
    return joined.select("transaction_id", "merchant_id", "known_merchant", "risk_tier",
                         "historical_fraud_rate")


def scored_silver(spark: SparkSession, lake_dir: str) -> DataFrame:
    return scoring.score_transactions(load_silver(spark, lake_dir),
                                      lake.read_table(spark, lake_dir, "merchants"))


def score_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return scored_silver(spark, lake_dir).select("transaction_id", "score", "decision")


def fraud_alerts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return scoring.fraud_alerts(scored_silver(spark, lake_dir))


def decision_records(spark: SparkSession, lake_dir: str, now=None) -> DataFrame:
    decoded = scoring.decode_events(lake.read_table(spark, lake_dir, "stream_batches"))
    recs = scoring.decision_records(decoded, lake.read_table(spark, lake_dir, "merchants"), now=now)
    return recs.select("batch_id", "sequence_number", *scoring.DECISION_COLUMNS)


def live_decisions(spark: SparkSession, lake_dir: str, now=DEFAULT_DECISIONS_NOW) -> DataFrame:
    return scoring.live_decisions(lake.read_table(spark, lake_dir, "decision_log"), now)


def decision_audit_trail(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For compliance: all decisions on a transaction, expired ones included."""
    return scoring.decision_trail(lake.read_table(spark, lake_dir, "decision_log"))


def online_offline_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Whether the live scorer and the batch rules still agree, day by day."""
    return scoring.scoring_drift(lake.read_table(spark, lake_dir, "decision_log"), lake.read_table(spark, lake_dir, "merchants"))


# ---- expected-result SQL (DuckDB dialect) for the tests ---------------------------------------

def _d(x: float) -> str:
    return f"CAST({x!r} AS DOUBLE)"


def score_sql(tier: str, channel: str, amount: str, rate: str, rules=SCORING) -> str:
    """The rule score as DuckDB SQL: double arithmetic in the same order, then rounding."""
    tier_w = " ".join(f"WHEN {tier} = '{k}' THEN {_d(w)}" for k, w in rules.tier_weights)
    chan_w = " ".join(f"WHEN {channel} = '{k}' THEN {_d(w)}" for k, w in rules.channel_weights)
    amt_w = " ".join(f"WHEN {amount} > {_d(a)} THEN {_d(w)}" for a, w in rules.amount_bands)
    total = (f"(((CASE {tier_w} ELSE {_d(rules.default_tier_weight)} END)"
             f" + (CASE {chan_w} ELSE {_d(rules.default_channel_weight)} END))"
             f" + (CASE {amt_w} ELSE {_d(0.0)} END))"
             f" + least({_d(rules.history_multiplier)} * {rate}, {_d(rules.history_cap)})")
    # Half-up rounding of the double's shortest decimal form, as Spark's round does.
    clamped = f"least(greatest({total}, {_d(0.0)}), {_d(1.0)})"
    return (f"CAST(round(CAST(CAST({clamped} AS VARCHAR) AS DECIMAL(38,17)), "
            f"{rules.score_decimals}) AS DOUBLE)")


def decision_sql(score: str, rules=SCORING) -> str:
    return (f"CASE WHEN {score} >= {rules.decline_at} THEN 'declined' "
            f"WHEN {score} >= {rules.hold_at} THEN 'held' ELSE 'approved' END")


SCORED_SILVER_CTES = SILVER_CTES + """,
risk AS (
  SELECT s.*, m.merchant_id IS NOT NULL AS known_merchant,
    coalesce(m.risk_tier, 'medium') AS risk_tier,
    coalesce(m.historical_fraud_rate, 0.03) AS historical_fraud_rate
  FROM silver s LEFT JOIN merchants m ON s.merchant_id = m.merchant_id),
scored AS (
  SELECT *, """ + score_sql("risk_tier", "channel", "amount_usd", "historical_fraud_rate") + """ AS score
  FROM risk)
"""

ATTACHED_MERCHANT_RISK_SQL = "WITH " + SCORED_SILVER_CTES + """
SELECT transaction_id, merchant_id, known_merchant, risk_tier, historical_fraud_rate FROM risk"""

RULE_SCORES_SQL = "WITH " + SCORED_SILVER_CTES + """
SELECT transaction_id, score, """ + decision_sql("score") + """ AS decision FROM scored"""

FRAUD_ALERTS_SQL = "WITH " + SCORED_SILVER_CTES + """
SELECT 'alert-' || sha256(transaction_id) AS alert_id, transaction_id, transaction_ts AS alert_ts,
  score AS fraud_score, 0.45 AS alert_threshold, CAST(NULL AS VARCHAR) AS analyst_action,
  CAST(NULL AS TIMESTAMP) AS review_ts, CAST(NULL AS VARCHAR) AS resolution
FROM scored WHERE score >= 0.45"""

LIVE_DECISIONS_SQL = r"""
WITH p AS (
  SELECT DISTINCT *, CASE WHEN regexp_matches(scored_at,
      '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?$')
    THEN TRY_CAST(replace(regexp_replace(scored_at, '(Z|\+00:00)$', ''), ' ', 'T') AS TIMESTAMP)
    END AS t,
    CASE decision WHEN 'declined' THEN 3 WHEN 'held' THEN 2 WHEN 'approved' THEN 1 ELSE 0 END AS d
  FROM decision_log),
r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY t DESC NULLS LAST,
    fraud_score DESC, d DESC, decision DESC, merchant_id DESC, amount_usd DESC, channel DESC,
    scored_at DESC, expires_at DESC) AS rn FROM p)
SELECT transaction_id, fraud_score, decision, merchant_id, amount_usd, channel, scored_at, expires_at
FROM r WHERE rn = 1 AND expires_at > 1717200000"""


STORED_DECISIONS_CTE = r"""
p AS (
  SELECT DISTINCT *, CASE WHEN regexp_matches(scored_at,
      '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?$')
    THEN TRY_CAST(replace(regexp_replace(scored_at, '(Z|\+00:00)$', ''), ' ', 'T') AS TIMESTAMP)
    END AS t,
    CASE decision WHEN 'declined' THEN 3 WHEN 'held' THEN 2 WHEN 'approved' THEN 1 ELSE 0 END AS d
  FROM decision_log)"""

DECISION_TRAIL_SQL = "WITH " + STORED_DECISIONS_CTE + """
SELECT transaction_id, CAST(row_number() OVER w AS INTEGER) AS step, t AS scored_at, fraud_score, decision,
  lag(decision) OVER w AS previous_decision, coalesce(decision <> lag(decision) OVER w, false) AS changed, lead(t) OVER w AS replaced_at
FROM p WINDOW w AS (PARTITION BY transaction_id ORDER BY t NULLS FIRST, fraud_score, d, decision)"""

SCORING_DRIFT_SQL = "WITH " + STORED_DECISIONS_CTE + """,
risk AS (
  SELECT p.*, coalesce(m.risk_tier, 'medium') AS risk_tier, coalesce(m.historical_fraud_rate, 0.03) AS rate
  FROM p LEFT JOIN merchants m ON p.merchant_id = m.merchant_id),
scored AS (SELECT *, """ + score_sql("risk_tier", "channel", "amount_usd", "rate") + """ AS score FROM risk),
decided AS (SELECT *, CASE """ + decision_sql("score") + """ WHEN 'declined' THEN 3 WHEN 'held' THEN 2 ELSE 1 END AS batch FROM scored)
SELECT CAST(t AS DATE) AS scored_date, count(*) AS decisions, count(*) FILTER (WHERE d > 0 AND batch > d) AS stricter,
  count(*) FILTER (WHERE d > 0 AND batch < d) AS looser, avg(abs(score - fraud_score)) AS mean_score_gap,
  max(abs(score - fraud_score)) AS max_score_gap
FROM decided GROUP BY 1"""
