"""Dashboard measures over the stored views, for a lake folder and an as-of date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import measures, warehouse
from payrisk.plans.warehouse_jobs import (CHARGEBACK_TRENDS_CTES, DAILY_KPIS_CTES, DEFAULT_AS_OF,
                                         FRAUD_OVERVIEW_CTES, VIEWS, facts_from_lake, refresh_views)
from payrisk.session import new_run_dir
from payrisk.sources import lake


def _overview(spark, lake_dir, as_of):
    return warehouse.mv_fraud_overview(facts_from_lake(spark, lake_dir),
                                       lake.read_table(spark, lake_dir, "merchants"), as_of)


def _trends(spark, lake_dir, as_of):
    return warehouse.mv_chargeback_trends(lake.read_table(spark, lake_dir, "chargebacks"),
                                          facts_from_lake(spark, lake_dir), as_of)


def _kpis(spark, lake_dir, as_of):
    return warehouse.mv_daily_kpis(facts_from_lake(spark, lake_dir), as_of)


def overview_totals(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.overview_totals(_overview(spark, lake_dir, as_of))


def high_risk_rate(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.high_risk_rate(_overview(spark, lake_dir, as_of))


def weighted_fraud_score(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.weighted_fraud_score(_overview(spark, lake_dir, as_of))


def chargeback_volume_rate(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.chargeback_volume_rate(_overview(spark, lake_dir, as_of))


def fraud_rate_band(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.fraud_rate_band(_overview(spark, lake_dir, as_of))


def fraud_trend(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.fraud_trend(_overview(spark, lake_dir, as_of), as_of)


def risk_channel_matrix(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.risk_channel_matrix(_overview(spark, lake_dir, as_of))


def measure_breakdown(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.measure_breakdown(_overview(spark, lake_dir, as_of), warehouse.dim_date(spark))


def chargeback_totals(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.chargeback_totals(_trends(spark, lake_dir, as_of))


def weighted_days_to_file(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.weighted_days_to_file(_trends(spark, lake_dir, as_of))


def rolling_30d_chargebacks(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.rolling_30d_chargebacks(_trends(spark, lake_dir, as_of), as_of)


def mom_chargeback_growth(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.mom_chargeback_growth(_trends(spark, lake_dir, as_of))


def forecast_next_month(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.forecast_next_month(_trends(spark, lake_dir, as_of))


def executive_rates(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.executive_rates(_kpis(spark, lake_dir, as_of))


def latency_and_volume(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.latency_and_volume(_kpis(spark, lake_dir, as_of))


def kpi_vs_target(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.kpi_vs_target(_kpis(spark, lake_dir, as_of))


def days_to_file_histogram(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measures.days_to_file_histogram(
        warehouse.dedup_chargebacks(lake.read_table(spark, lake_dir, "chargebacks")))


def chargeback_outcomes_by_reason(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Dispute outcomes per reason code over all chargebacks (one row per chargeback id, as
    last delivered, because a dispute's status changes)."""
    return measures.chargeback_outcomes_by_reason(
        warehouse.dedup_chargebacks(lake.read_table(spark, lake_dir, "chargebacks"), latest=True))


def stored_dashboard_cards(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """The headline cards of a warehouse, from its views as they were last stored."""
    return measures.dashboard_cards(*[lake.read_snapshot(spark, warehouse_root, view) for view in VIEWS])


def dashboard_cards(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a lake into a warehouse, refresh its views, and fill the cards from them."""
    out_dir = out_dir or new_run_dir(spark, "dashboards")
    refresh_views(spark, lake_dir, out_dir)
    return stored_dashboard_cards(spark, out_dir)


# ---- expected-result SQL (DuckDB dialect) for the tests ---------------------------------------

OVERVIEW_TOTALS_SQL = "WITH " + FRAUD_OVERVIEW_CTES + """
SELECT channel, CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
  sum(total_volume) AS total_volume, CAST(sum(high_risk_count) AS BIGINT) AS high_risk_count
FROM mv_fraud_overview GROUP BY channel"""

HIGH_RISK_RATE_SQL = "WITH " + FRAUD_OVERVIEW_CTES + """
SELECT risk_tier, coalesce(sum(high_risk_count) / nullif(sum(total_transactions), 0), 0) AS high_risk_rate
FROM mv_fraud_overview GROUP BY risk_tier"""

WEIGHTED_FRAUD_SCORE_SQL = "WITH " + FRAUD_OVERVIEW_CTES + """
SELECT category_name, coalesce(coalesce(sum(avg_fraud_score * total_transactions), 0)
  / nullif(sum(total_transactions), 0), 0) AS weighted_fraud_score
FROM mv_fraud_overview GROUP BY category_name"""

CHARGEBACK_VOLUME_RATE_SQL = "WITH " + FRAUD_OVERVIEW_CTES + """
SELECT risk_tier, coalesce(sum(chargeback_volume) / nullif(sum(total_volume), 0), 0)
  AS chargeback_volume_rate
FROM mv_fraud_overview GROUP BY risk_tier"""

FRAUD_RATE_BAND_SQL = "WITH r AS (" + CHARGEBACK_VOLUME_RATE_SQL + """)
SELECT risk_tier, chargeback_volume_rate, CASE WHEN chargeback_volume_rate >= 0.05 THEN '#E24B4A'
  WHEN chargeback_volume_rate >= 0.02 THEN '#EF9F27' ELSE '#639922' END AS band_color FROM r"""

FRAUD_TREND_SQL = "WITH " + FRAUD_OVERVIEW_CTES + """,
t AS (
  SELECT channel,
    CAST(coalesce(sum(high_risk_count) FILTER (WHERE transaction_date BETWEEN DATE '2024-06-30' - 6
      AND DATE '2024-06-30'), 0) AS BIGINT) AS current_high_risk,
    CAST(coalesce(sum(high_risk_count) FILTER (WHERE transaction_date BETWEEN DATE '2024-06-30' - 13
      AND DATE '2024-06-30' - 7), 0) AS BIGINT) AS previous_high_risk
  FROM mv_fraud_overview GROUP BY channel)
SELECT *, coalesce((current_high_risk - previous_high_risk) / nullif(previous_high_risk, 0), 0)
  AS fraud_trend FROM t"""

RISK_CHANNEL_MATRIX_SQL = "WITH " + FRAUD_OVERVIEW_CTES + """
SELECT risk_tier,
  coalesce(sum(high_risk_count) FILTER (WHERE channel = 'online')
    / nullif(sum(total_transactions) FILTER (WHERE channel = 'online'), 0), 0) AS online,
  coalesce(sum(high_risk_count) FILTER (WHERE channel = 'pos')
    / nullif(sum(total_transactions) FILTER (WHERE channel = 'pos'), 0), 0) AS pos,
  coalesce(sum(high_risk_count) FILTER (WHERE channel = 'mobile')
    / nullif(sum(total_transactions) FILTER (WHERE channel = 'mobile'), 0), 0) AS mobile,
  coalesce(sum(high_risk_count) FILTER (WHERE channel = 'phone')
    / nullif(sum(total_transactions) FILTER (WHERE channel = 'phone'), 0), 0) AS phone
FROM mv_fraud_overview GROUP BY risk_tier"""

MEASURE_BREAKDOWN_SQL = "WITH " + FRAUD_OVERVIEW_CTES + """
SELECT CAST(year(transaction_date) AS SMALLINT) AS year, CAST(month(transaction_date) AS SMALLINT) AS month,
  monthname(transaction_date) AS month_name,
  CAST(sum(total_transactions) AS BIGINT) AS total_transactions, sum(total_volume) AS total_volume,
  coalesce(sum(high_risk_count) / nullif(sum(total_transactions), 0), 0) AS high_risk_rate
FROM mv_fraud_overview WHERE risk_tier IN ('high', 'critical') GROUP BY ALL"""

CHARGEBACK_TOTALS_SQL = "WITH " + CHARGEBACK_TRENDS_CTES + """
SELECT country_code, CAST(sum(chargeback_count) AS BIGINT) AS total_chargebacks,
  coalesce(sum(chargeback_amount), 0) AS chargeback_amount
FROM mv_chargeback_trends GROUP BY country_code"""

WEIGHTED_DAYS_TO_FILE_SQL = "WITH " + CHARGEBACK_TRENDS_CTES + """
SELECT reason_code, coalesce(coalesce(sum(avg_days_to_file * chargeback_count), 0)
  / nullif(sum(chargeback_count), 0), 0) AS weighted_days_to_file
FROM mv_chargeback_trends GROUP BY reason_code"""

ROLLING_30D_CHARGEBACKS_SQL = "WITH " + CHARGEBACK_TRENDS_CTES + """,
days AS (
  SELECT CAST(d AS DATE) AS date FROM range((SELECT min(transaction_date) FROM mv_chargeback_trends),
    DATE '2024-06-30' + 1, INTERVAL 1 DAY) r(d)),
daily AS (SELECT transaction_date, sum(chargeback_count) AS n FROM mv_chargeback_trends GROUP BY 1)
SELECT d.date, CAST(coalesce(sum(x.n), 0) AS BIGINT) AS rolling_30d_chargebacks
FROM days d LEFT JOIN daily x ON x.transaction_date BETWEEN d.date - 29 AND d.date
GROUP BY d.date"""

MONTHLY_AMOUNT_CTES = CHARGEBACK_TRENDS_CTES + """,
months AS (
  SELECT CAST(m AS DATE) AS month FROM range(
    (SELECT date_trunc('month', min(transaction_date)) FROM mv_chargeback_trends),
    (SELECT date_trunc('month', max(transaction_date)) FROM mv_chargeback_trends) + INTERVAL 1 MONTH,
    INTERVAL 1 MONTH) r(m)),
amounts AS (
  SELECT m.month, coalesce(sum(v.chargeback_amount), 0) AS amount
  FROM months m LEFT JOIN mv_chargeback_trends v ON date_trunc('month', v.transaction_date) = m.month
  GROUP BY m.month),
growth AS (
  SELECT month, amount, coalesce((amount - lag(amount) OVER (ORDER BY month))
    / nullif(lag(amount) OVER (ORDER BY month), 0), 0) AS mom_growth FROM amounts)
"""

MOM_CHARGEBACK_GROWTH_SQL = "WITH " + MONTHLY_AMOUNT_CTES + "SELECT * FROM growth"

FORECAST_NEXT_MONTH_SQL = "WITH " + MONTHLY_AMOUNT_CTES + """,
trail AS (
  SELECT g.month, coalesce(sum(v.chargeback_amount), 0) AS trailing_90d
  FROM growth g LEFT JOIN mv_chargeback_trends v
    ON v.transaction_date BETWEEN last_day(g.month) - 89 AND last_day(g.month)
  GROUP BY g.month)
SELECT g.month, t.trailing_90d, t.trailing_90d / 3 * (1 + g.mom_growth) AS forecast
FROM growth g JOIN trail t ON g.month = t.month"""

EXECUTIVE_RATES_SQL = "WITH " + DAILY_KPIS_CTES + """
SELECT coalesce(sum(fraud_count) / nullif(sum(total_transactions), 0), 0) AS platform_fraud_rate,
  coalesce(sum(fraud_count) / nullif(sum(total_transactions), 0), 0) AS detection_rate,
  coalesce(sum(detection_rate * fraud_count) FILTER (WHERE detection_rate IS NOT NULL)
    / nullif(sum(fraud_count) FILTER (WHERE detection_rate IS NOT NULL), 0), 0) AS decision_detection_rate
FROM mv_daily_kpis"""

LATENCY_AND_VOLUME_SQL = "WITH " + DAILY_KPIS_CTES + """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  coalesce(sum(avg_latency_ms * total_transactions) / nullif(sum(total_transactions), 0), 0) AS avg_latency_ms,
  coalesce(sum(total_volume), 0) AS daily_volume
FROM mv_daily_kpis GROUP BY 1"""

KPI_VS_TARGET_SQL = "WITH e AS (" + EXECUTIVE_RATES_SQL + """)
SELECT detection_rate - 0.85 AS detection_gap, 0.008 - platform_fraud_rate AS fraud_rate_gap,
  0.85 AS detection_target, 0.05 AS false_positive_target, 0.008 AS chargeback_rate_target,
  3000.0 AS latency_target_ms FROM e"""

DAYS_TO_FILE_HISTOGRAM_SQL = """
WITH cb AS (SELECT DISTINCT ON (chargeback_id) * FROM chargebacks ORDER BY chargeback_id, received_at)
SELECT CAST(floor(days_to_file / 5) * 5 AS INTEGER) AS bucket_start, count(*) AS chargebacks
FROM cb WHERE days_to_file IS NOT NULL GROUP BY 1"""

CHARGEBACK_OUTCOMES_SQL = """
WITH cb AS (SELECT DISTINCT ON (chargeback_id) * FROM chargebacks ORDER BY chargeback_id, received_at DESC),
s AS (SELECT *, lower(trim(status)) AS st FROM cb)
SELECT reason_code, count(*) AS chargebacks, count(*) FILTER (WHERE st = 'won') AS won,
  count(*) FILTER (WHERE st = 'lost') AS lost, count(*) FILTER (WHERE st IN ('open', 'pending')) AS open,
  coalesce(sum(amount_usd) FILTER (WHERE st = 'won'), 0) AS won_amount,
  coalesce(sum(amount_usd) FILTER (WHERE st = 'lost'), 0) AS lost_amount,
  coalesce(count(*) FILTER (WHERE st = 'won') / nullif(count(*) FILTER (WHERE st IN ('won', 'lost')), 0), 0)
    AS win_rate,
  avg(resolution_date - chargeback_date) FILTER (WHERE st IN ('won', 'lost')) AS avg_days_to_resolution
FROM s GROUP BY reason_code"""
