"""Feature and merchant analytics queries over a lake folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import features, gold, thresholds
from payrisk.plans.gold_jobs import MERCHANT_RISK_PROFILES_SQL, PROFILE_COLUMNS
from payrisk.plans.silver_jobs import SILVER_CTES, load_silver, read_silver, run_bronze_to_silver
from payrisk.session import new_run_dir
from payrisk.sources import lake

DEFAULT_AS_OF = _dt.date(2024, 6, 30)


def _lake(spark, lake_dir, name):
    return lake.read_table(spark, lake_dir, name)


def enrich_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.enrich_transactions(load_silver(spark, lake_dir, columns=("merchant_id", "amount_usd", "is_fraudulent")), _lake(spark, lake_dir, "merchants"),
                                        _lake(spark, lake_dir, "chargebacks"))


def velocity_features(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.velocity_features(load_silver(spark, lake_dir, columns=("card_token",)))


def rolling_merchant_risk(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.rolling_merchant_risk(load_silver(spark, lake_dir, columns=("merchant_id", "card_token", "amount_usd", "is_fraudulent")))


def fraud_by_card_bin(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.fraud_by_card_bin(load_silver(spark, lake_dir, columns=("merchant_id", "card_token", "channel", "amount_usd", "is_fraudulent", "fraud_score")), _lake(spark, lake_dir, "card_bins"))


def match_chargebacks(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.match_chargebacks(_lake(spark, lake_dir, "chargebacks"), load_silver(spark, lake_dir, columns=("merchant_id", "amount_usd")))


def threshold_sweep(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.threshold_sweep(load_silver(spark, lake_dir, columns=("fraud_score", "is_fraudulent")))


def approval_thresholds(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stop scores that meet the detection target while refusing few good payments."""
    silver = load_silver(spark, lake_dir, columns=("merchant_id", "channel", "fraud_score", "is_fraudulent"))
    return thresholds.approval_thresholds(thresholds.score_histogram(silver, _lake(spark, lake_dir, "merchants")))


def approx_unique_cards(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.approx_unique_cards(load_silver(spark, lake_dir, columns=("merchant_id", "card_token")))


def approx_latency_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.approx_latency_quantiles(load_silver(spark, lake_dir, columns=("processing_latency_ms",)))


def tier_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    profiles = gold.merchant_risk_profiles(load_silver(spark, lake_dir, columns=PROFILE_COLUMNS))
    return features.tier_drift(profiles, _lake(spark, lake_dir, "merchants"))


def reprocess_window(spark: SparkSession, silver_path: str, enriched_path: str, merchants: DataFrame,
                     chargebacks: DataFrame, as_of=DEFAULT_AS_OF, days: int = 45) -> DataFrame:
    """Recompute the trailing ``days`` days of the enriched table with all chargebacks known
    now and replace only those date partitions (dynamic overwrite). Silver is read with a
    date filter, so only the window's partitions are scanned."""
    lo = F.date_sub(F.lit(as_of).cast("date"), days - 1)
    hi = F.lit(as_of).cast("date")
    window = read_silver(spark, silver_path).filter(F.col("transaction_date").between(lo, hi))
    fresh = features.enrich_transactions(window, merchants, chargebacks)
    lake.write_table(fresh, enriched_path, partition_by=("transaction_date",), dynamic=True)
    return spark.read.parquet(enriched_path).filter(F.col("transaction_date").between(lo, hi))


def reprocess_late_window(spark: SparkSession, lake_dir: str, out_dir: str | None = None,
                          as_of=DEFAULT_AS_OF, days: int = 45) -> DataFrame:
    """Build silver and the enriched table by day, then reprocess the trailing window."""
    out_dir = out_dir or new_run_dir(spark, "enriched")
    run = run_bronze_to_silver(spark, _lake(spark, lake_dir, "card_txns"), f"{out_dir}/silver",
                               f"{out_dir}/quarantine")
    merchants, cbs = _lake(spark, lake_dir, "merchants"), _lake(spark, lake_dir, "chargebacks")
    enriched_path = f"{out_dir}/enriched_transactions"
    full = features.enrich_transactions(read_silver(spark, run.silver_path), merchants, cbs)
    lake.write_table(full, enriched_path, partition_by=("transaction_date",))
    out = reprocess_window(spark, run.silver_path, enriched_path, merchants, cbs, as_of, days)
    cols = ["transaction_id", "transaction_date", "merchant_id", "amount_usd", "is_fraudulent",
            "category_name", "merchant_risk_tier", "merchant_country", "chargeback_count",
            "chargeback_amount", "first_chargeback_date"]
    return out.select(*cols)


# ---- expected-result SQL (DuckDB dialect) for the tests ---------------------------------------

CB_CTES = """
cb AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY chargeback_id ORDER BY received_at) AS rn
    FROM chargebacks) WHERE rn = 1),
cb_agg AS (
  SELECT transaction_id, count(*) AS chargeback_count, sum(amount_usd) AS chargeback_amount,
    min(chargeback_date) AS first_chargeback_date FROM cb GROUP BY transaction_id)
"""

ENRICHED_TRANSACTIONS_SQL = "WITH " + SILVER_CTES + "," + CB_CTES + """
SELECT s.transaction_id, s.transaction_date, s.merchant_id, s.amount_usd, s.is_fraudulent,
  m.category_name, m.risk_tier AS merchant_risk_tier, m.country AS merchant_country,
  coalesce(c.chargeback_count, 0) AS chargeback_count, c.chargeback_amount, c.first_chargeback_date
FROM silver s LEFT JOIN merchants m ON s.merchant_id = m.merchant_id
LEFT JOIN cb_agg c ON s.transaction_id = c.transaction_id"""

LATE_WINDOW_SQL = "SELECT * FROM (" + ENRICHED_TRANSACTIONS_SQL + """)
WHERE transaction_date BETWEEN DATE '2024-06-30' - 44 AND DATE '2024-06-30'"""

VELOCITY_SQL = "WITH " + SILVER_CTES + """
SELECT transaction_id, card_token, transaction_ts,
  count(*) OVER (PARTITION BY card_token ORDER BY epoch_us(transaction_ts)
    RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS txn_count_1h,
  count(*) OVER (PARTITION BY card_token ORDER BY epoch_us(transaction_ts)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS txn_count_24h,
  count(*) OVER (PARTITION BY card_token ORDER BY epoch_us(transaction_ts)
    RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW) AS txn_count_7d
FROM silver"""

ROLLING_MERCHANT_RISK_SQL = "WITH " + SILVER_CTES + """,
ends AS (SELECT DISTINCT merchant_id, transaction_date AS window_end FROM silver)
SELECT e.merchant_id, e.window_end, count(*) AS total_transactions,
  sum(s.amount_usd) AS total_volume, count(*) FILTER (WHERE s.is_fraudulent) AS fraud_count,
  count(*) FILTER (WHERE s.is_fraudulent) / count(*) AS fraud_rate,
  count(DISTINCT s.card_token) AS unique_cards
FROM ends e JOIN silver s ON s.merchant_id = e.merchant_id
  AND s.transaction_date BETWEEN e.window_end - 29 AND e.window_end
GROUP BY e.merchant_id, e.window_end"""

CARD_BIN_SQL = "WITH " + SILVER_CTES + """,
a AS (
  SELECT transaction_date, merchant_id, coalesce(split_part(card_token, '_', 2), '') AS bin_prefix,
    channel, count(*) AS total_transactions, sum(amount_usd) AS total_volume,
    count(*) FILTER (WHERE is_fraudulent) AS fraud_count, avg(fraud_score) AS avg_fraud_score
  FROM silver GROUP BY ALL)
SELECT a.transaction_date, a.merchant_id, a.bin_prefix, a.channel, b.card_brand, b.card_type,
  a.total_transactions, a.total_volume, a.fraud_count, a.avg_fraud_score
FROM a LEFT JOIN card_bins b ON a.bin_prefix = b.bin_prefix"""

MATCHED_CHARGEBACKS_SQL = "WITH " + SILVER_CTES + "," + CB_CTES + """
SELECT cb.chargeback_id, cb.transaction_id, s.transaction_date,
  CAST(cb.chargeback_date - s.transaction_date AS INTEGER) AS lag_days,
  coalesce(cb.chargeback_date - s.transaction_date BETWEEN 0 AND 45, false) AS matched,
  s.merchant_id, s.amount_usd AS transaction_amount
FROM cb LEFT JOIN silver s ON cb.transaction_id = s.transaction_id"""

THRESHOLD_SWEEP_SQL = "WITH " + SILVER_CTES + """,
t AS (SELECT round(0.05 * i, 2) AS threshold FROM range(1, 20) r(i)),
c AS (
  SELECT t.threshold,
    count(s.transaction_id) FILTER (WHERE s.fraud_score > t.threshold) AS total_flagged,
    count(s.transaction_id) FILTER (WHERE s.fraud_score > t.threshold AND s.is_fraudulent) AS detected,
    count(s.transaction_id) FILTER (WHERE s.fraud_score > t.threshold AND NOT s.is_fraudulent) AS false_positives,
    count(s.transaction_id) FILTER (WHERE s.is_fraudulent) AS actual_fraud
  FROM t, silver s GROUP BY t.threshold)
SELECT *, coalesce(detected / nullif(actual_fraud, 0), 0) AS detection_rate,
  coalesce(false_positives / nullif(total_flagged, 0), 0) AS false_positive_rate FROM c"""

TIER_DRIFT_SQL = "WITH p AS (" + MERCHANT_RISK_PROFILES_SQL + """)
SELECT p.merchant_id, m.risk_tier AS assigned_tier, p.computed_risk_tier AS computed_tier,
  p.fraud_rate, p.total_transactions
FROM p JOIN merchants m ON p.merchant_id = m.merchant_id
WHERE p.computed_risk_tier IS DISTINCT FROM m.risk_tier"""


def merchant_tier_at_transaction(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Silver transactions with the merchant version (tier, category) valid on their date,
    taken from the versioned merchant dimension built from the snapshot and change feed."""
    from payrisk.operators import warehouse
    dim = warehouse.scd2_merge(_lake(spark, lake_dir, "merchants"), _lake(spark, lake_dir, "merchant_updates"))
    return features.merchant_version_at_transaction(load_silver(spark, lake_dir, columns=("merchant_id",)), dim)


# Versioned dimension in DuckDB: the snapshot row plus the last update per merchant and date,
# keeping only states that differ from the previous one (nulls equal).
MERCHANT_VERSIONS_CTES = """
states AS (
  SELECT merchant_id, onboarding_date AS effective_from, 0 AS src, NULL::TIMESTAMPTZ AS received_at,
    NULL::BIGINT AS update_id, merchant_name, category_code, category_name, risk_tier,
    country AS country_code, city FROM merchants
  UNION ALL
  SELECT merchant_id, effective_date, 1, received_at, update_id, merchant_name, category_code,
    category_name, risk_tier, country_code, city FROM merchant_updates),
last_state AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id, effective_from
      ORDER BY src DESC, received_at DESC NULLS LAST, update_id DESC NULLS LAST) AS rn FROM states)
  WHERE rn = 1),
changed AS (
  SELECT *, lag(merchant_name) OVER w IS NOT DISTINCT FROM merchant_name
    AND lag(category_code) OVER w IS NOT DISTINCT FROM category_code
    AND lag(category_name) OVER w IS NOT DISTINCT FROM category_name
    AND lag(risk_tier) OVER w IS NOT DISTINCT FROM risk_tier
    AND lag(country_code) OVER w IS NOT DISTINCT FROM country_code
    AND lag(city) OVER w IS NOT DISTINCT FROM city
    AND lag(effective_from) OVER w IS NOT NULL AS same
  FROM last_state WINDOW w AS (PARTITION BY merchant_id ORDER BY effective_from)),
versions AS (
  SELECT merchant_id, merchant_name, category_code, category_name, risk_tier, country_code, city,
    effective_from,
    coalesce(lead(effective_from) OVER (PARTITION BY merchant_id ORDER BY effective_from),
             DATE '9999-12-31') AS effective_to
  FROM changed WHERE NOT same)
"""

MERCHANT_DIMENSION_SQL = "WITH " + MERCHANT_VERSIONS_CTES + """
SELECT *, effective_to = DATE '9999-12-31' AS is_current FROM versions"""

MERCHANT_TIER_AT_TRANSACTION_SQL = "WITH " + SILVER_CTES + "," + MERCHANT_VERSIONS_CTES + """
SELECT s.transaction_id, s.transaction_date, s.merchant_id, v.risk_tier, v.category_name,
  v.effective_from, v.effective_to = DATE '9999-12-31' AS version_is_current
FROM silver s LEFT JOIN versions v ON s.merchant_id = v.merchant_id
  AND s.transaction_date >= v.effective_from AND s.transaction_date < v.effective_to"""


def merchant_chargeback_rate_daily(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Point-in-time chargeback rate per merchant and day (chargebacks by filing date)."""
    return features.merchant_chargeback_rate_daily(load_silver(spark, lake_dir, columns=("merchant_id",)),
                                                   _lake(spark, lake_dir, "chargebacks"))


MERCHANT_CHARGEBACK_RATE_SQL = "WITH " + SILVER_CTES + "," + CB_CTES + """,
tx AS (SELECT merchant_id, transaction_date AS date, count(*) AS tx FROM silver GROUP BY 1, 2),
cbd AS (
  SELECT s.merchant_id, c.chargeback_date AS date, count(*) AS cb
  FROM cb c JOIN silver s ON c.transaction_id = s.transaction_id GROUP BY 1, 2),
d AS (
  SELECT merchant_id, date, sum(tx) AS tx, sum(cb) AS cb FROM (
    SELECT merchant_id, date, tx, 0 AS cb FROM tx UNION ALL SELECT merchant_id, date, 0, cb FROM cbd)
  GROUP BY 1, 2),
r AS (
  SELECT merchant_id, date,
    CAST(coalesce(sum(tx) OVER before, 0) AS BIGINT) AS transactions_to_date,
    CAST(coalesce(sum(cb) OVER before, 0) AS BIGINT) AS chargebacks_to_date
  FROM d WINDOW before AS (PARTITION BY merchant_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(chargebacks_to_date / nullif(transactions_to_date, 0), 0) AS chargeback_rate_to_date
FROM r"""
