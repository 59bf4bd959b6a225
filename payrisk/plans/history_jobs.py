"""Queries over a lake folder that look at merchants, cards and chargebacks as of a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import gold, history, warehouse
from payrisk.plans.gold_jobs import MERCHANT_RISK_PROFILES_SQL, PROFILE_COLUMNS
from payrisk.plans.silver_jobs import SILVER_CTES, load_silver
from payrisk.plans.warehouse_jobs import DEFAULT_AS_OF, facts_from_lake
from payrisk.session import new_run_dir
from payrisk.sources.lake import read_table, stored


def merchant_risk_with_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Merchants' chargeback rate and tier as they stood on any date."""
    silver = load_silver(spark, lake_dir, columns=PROFILE_COLUMNS)
    return history.merchant_risk_with_history(silver, read_table(spark, lake_dir, "chargebacks"), gold.merchant_risk_profiles(silver))


def transaction_features(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the feature table that training and scoring share."""
    versions = warehouse.scd2_merge(read_table(spark, lake_dir, "merchants"), read_table(spark, lake_dir, "merchant_updates"))
    silver = load_silver(spark, lake_dir, columns=("merchant_id", "card_token", "is_fraudulent"))
    path = f"{out_dir or new_run_dir(spark, 'features')}/transaction_features"
    work = f"{new_run_dir(spark, 'feature-transactions')}/transactions"
    features = history.transaction_features(silver, versions, read_table(spark, lake_dir, "chargebacks"),
                                            store=lambda rows: stored(rows, work))
    return stored(features, path)


def find_compromised_merchants(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Merchants where unusually many cards had shopped shortly before fraud began on them."""
    return history.find_compromised_merchants(load_silver(spark, lake_dir, columns=("merchant_id", "card_token", "is_fraudulent")))


def chargeback_loss_reserve(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What is still to be expected in chargebacks, per transaction month."""
    chargebacks, _ = warehouse.stage_chargebacks(read_table(spark, lake_dir, "chargebacks"))
    return history.chargeback_loss_reserve(chargebacks, facts_from_lake(spark, lake_dir), as_of)


# ---- expected-result SQL (DuckDB dialect) for the tests ---------------------------------------

RISK_HISTORY_SQL = "WITH " + SILVER_CTES + """,
filed AS (SELECT transaction_id, min(chargeback_date) AS filed FROM chargebacks GROUP BY 1),
turned AS (SELECT merchant_id, greatest(filed, transaction_date) AS d FROM silver JOIN filed USING (transaction_id)),
days AS (SELECT DISTINCT merchant_id, transaction_date AS d FROM silver UNION SELECT merchant_id, d FROM turned),
totals AS (
  SELECT merchant_id, CAST(d + 1 AS DATE) AS valid_from,
    CAST(coalesce(lead(d) OVER (PARTITION BY merchant_id ORDER BY d) + 1, DATE '9999-12-31') AS DATE) AS valid_to,
    (SELECT count(*) FROM silver s WHERE s.merchant_id = days.merchant_id AND s.transaction_date <= days.d) AS total_transactions,
    (SELECT count(*) FROM turned t WHERE t.merchant_id = days.merchant_id AND t.d <= days.d) AS charged_back_transactions
  FROM days),
rates AS (SELECT *, CASE WHEN total_transactions > 0 THEN charged_back_transactions / total_transactions ELSE 0.0 END AS chargeback_rate FROM totals)
SELECT r.*, CASE WHEN chargeback_rate >= 0.06 THEN 'critical' WHEN chargeback_rate >= 0.04 THEN 'high'
    WHEN chargeback_rate >= 0.02 THEN 'medium' ELSE 'low' END AS risk_tier,
  p.fraud_rate AS current_fraud_rate, p.computed_risk_tier AS current_risk_tier
FROM rates r JOIN (""" + MERCHANT_RISK_PROFILES_SQL + ") p USING (merchant_id)"

COMPROMISED_MERCHANTS_SQL = "WITH " + SILVER_CTES + """,
onsets AS (SELECT card_token, min(transaction_ts) AS onset FROM silver WHERE is_fraudulent GROUP BY 1),
visits AS (
  SELECT merchant_id, s.card_token, coalesce(transaction_ts >= onset - INTERVAL 30 DAY AND transaction_ts < onset, false) AS exposed
  FROM silver s LEFT JOIN onsets o ON s.card_token = o.card_token WHERE is_fraudulent IS DISTINCT FROM true),
merchant AS (
  SELECT merchant_id, count(DISTINCT card_token) AS cards,
    count(DISTINCT CASE WHEN exposed THEN card_token END) AS exposed_cards FROM visits GROUP BY 1)
SELECT merchant_id, cards, exposed_cards, exposed_cards / cards AS exposure_rate,
  coalesce((exposed_cards / cards) / nullif((SELECT sum(exposed_cards) / sum(cards) FROM merchant), 0), 0) AS lift
FROM merchant"""
