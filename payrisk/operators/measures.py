"""Dashboard measures over the stored views.

Each measure is an aggregate that can be evaluated under any grouping (``by``) and filter
(``where``), standing in for report slicers. Every ratio is 0 on a zero or missing
denominator. Trailing periods are calendar days, computed on a dense day spine with range
frames before any date filter applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payrisk.functions import safe_ratio
from payrisk.rules import CHANNELS, DASHBOARD


def _grouped(view: DataFrame, by, where: Column | None):
    v = view if where is None else view.filter(where)
    by = list(by or [])
    return v.groupBy(*by) if by else v.groupBy()


def _sum0(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0))


# ---- over mv_fraud_overview --------------------------------------------------------------

def overview_totals(view: DataFrame, by=("channel",), where=None) -> DataFrame:
    return _grouped(view, by, where).agg(
        _sum0("total_transactions").cast("bigint").alias("total_transactions"),
        F.coalesce(F.sum("total_volume"), F.lit(0.0)).alias("total_volume"),
        _sum0("high_risk_count").cast("bigint").alias("high_risk_count"))


def high_risk_rate_expr() -> Column:
    return safe_ratio(F.sum("high_risk_count"), F.sum("total_transactions"))


def high_risk_rate(view: DataFrame, by=("risk_tier",), where=None) -> DataFrame:
    return _grouped(view, by, where).agg(high_risk_rate_expr().alias("high_risk_rate"))


def weighted_fraud_score(view: DataFrame, by=("category_name",), where=None) -> DataFrame:
    num = F.sum(F.col("avg_fraud_score") * F.col("total_transactions"))
    return _grouped(view, by, where).agg(
        safe_ratio(F.coalesce(num, F.lit(0.0)), F.sum("total_transactions")).alias("weighted_fraud_score"))


def chargeback_volume_rate_expr() -> Column:
    return safe_ratio(F.sum("chargeback_volume"), F.sum("total_volume"))


def chargeback_volume_rate(view: DataFrame, by=("risk_tier",), where=None) -> DataFrame:
    return _grouped(view, by, where).agg(chargeback_volume_rate_expr().alias("chargeback_volume_rate"))


def band_color(rate: Column, rules=DASHBOARD) -> Column:
    expr = None
    for at_least, color in rules.band_colors:
        expr = F.when(rate >= at_least, color) if expr is None else expr.when(rate >= at_least, color)
    return expr.otherwise(rules.default_band_color)


def fraud_rate_band(view: DataFrame, by=("risk_tier",), where=None) -> DataFrame:
    rates = chargeback_volume_rate(view, by, where)
    return rates.withColumn("band_color", band_color(F.col("chargeback_volume_rate")))


def fraud_trend(view: DataFrame, as_of, by=("channel",), where=None) -> DataFrame:
    """High-risk count over the 7 days ending ``as_of`` against the 7 days before."""
    d = F.datediff(F.lit(as_of).cast("date"), F.col("transaction_date"))
    current = _sum0_when((d >= 0) & (d <= 6))
    previous = _sum0_when((d >= 7) & (d <= 13))
    out = _grouped(view, by, where).agg(current.alias("current_high_risk"),
                                        previous.alias("previous_high_risk"))
    return out.withColumn("fraud_trend", safe_ratio(
        F.col("current_high_risk") - F.col("previous_high_risk"), F.col("previous_high_risk")))


def _sum0_when(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("high_risk_count"))), F.lit(0)).cast("bigint")


def risk_channel_matrix(view: DataFrame, channels=CHANNELS, where=None) -> DataFrame:
    """High-risk rate with tiers as rows and the known channels as columns (0 when empty)."""
    v = view if where is None else view.filter(where)
    pivot = v.groupBy("risk_tier").pivot("channel", list(channels)).agg(high_risk_rate_expr())
    return pivot.select("risk_tier", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in channels])


def measure_breakdown(view: DataFrame, calendar: DataFrame, tiers=("high", "critical")) -> DataFrame:
    """Overview measures by calendar year and month, with a risk-tier slicer."""
    v = view.filter(F.col("risk_tier").isin(*tiers)) if tiers else view
    cal = F.broadcast(calendar.select(F.col("date_key").alias("transaction_date"),
                                      "year", "month", "month_name"))
    joined = v.join(cal, "transaction_date", "inner")
    return joined.groupBy("year", "month", "month_name").agg(
        _sum0("total_transactions").cast("bigint").alias("total_transactions"),
        F.coalesce(F.sum("total_volume"), F.lit(0.0)).alias("total_volume"),
        high_risk_rate_expr().alias("high_risk_rate"))


# ---- over mv_chargeback_trends -----------------------------------------------------------

def chargeback_totals(view: DataFrame, by=("country_code",), where=None) -> DataFrame:
    return _grouped(view, by, where).agg(
        _sum0("chargeback_count").cast("bigint").alias("total_chargebacks"),
        F.coalesce(F.sum("chargeback_amount"), F.lit(0.0)).alias("chargeback_amount"))


def weighted_days_to_file(view: DataFrame, by=("reason_code",), where=None) -> DataFrame:
    num = F.sum(F.col("avg_days_to_file") * F.col("chargeback_count"))
    return _grouped(view, by, where).agg(
        safe_ratio(F.coalesce(num, F.lit(0.0)), F.sum("chargeback_count")).alias("weighted_days_to_file"))


def _daily(view: DataFrame, value: str, alias: str) -> DataFrame:
    return view.groupBy(F.col("transaction_date").alias("date")).agg(F.sum(value).alias(alias))


def _day_spine(view: DataFrame, end: Column | None = None) -> DataFrame:
    """Dense calendar from the view's first date to ``end`` (default: its last date), built in
    the plan from the view's bounds, so no value travels through the driver. Its size is
    bounded by the calendar span, not by the data."""
    bounds = view.agg(F.min("transaction_date").alias("_lo"), F.max("transaction_date").alias("_hi"))
    stop = F.col("_hi") if end is None else end
    return bounds.filter(F.col("_lo").isNotNull() & (F.col("_lo") <= stop)) \
        .select(F.explode(F.sequence(F.col("_lo"), stop)).alias("date"))


def rolling_30d_chargebacks(view: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Chargebacks over the ``days`` days ending on each date, from the view's first date to
    ``as_of``, every day present."""
    dense = _day_spine(view, F.lit(as_of).cast("date")).join(_daily(view, "chargeback_count", "n"),
                                                              "date", "left")
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return dense.select("date", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint")
                        .alias("rolling_30d_chargebacks"))


def _monthly_growth(view: DataFrame, trailing_days: int = 90) -> DataFrame:
    """Per calendar month from the view's first to its last month: the chargeback amount, its
    change against the month before, and the amount over the ``trailing_days`` days ending on
    the month's last day. One plan over a dense day spine."""
    spine = _day_spine(view, F.last_day(F.col("_hi")))
    daily = spine.join(_daily(view, "chargeback_amount", "amt"), "date", "left")
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-(trailing_days - 1), 0)
    per_day = daily.select("date", "amt", F.sum("amt").over(w).alias("_trail"))
    months = per_day.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.coalesce(F.sum("amt"), F.lit(0.0)).alias("amount"),
        F.max_by("_trail", "date").alias("trailing_90d"))
    prev = F.lag("amount").over(Window.orderBy("month"))
    return months.select("month", "amount",
                         safe_ratio(F.col("amount") - prev, prev).alias("mom_growth"),
                         F.coalesce("trailing_90d", F.lit(0.0)).alias("trailing_90d"))


def mom_chargeback_growth(view: DataFrame) -> DataFrame:
    """Relative change of the monthly chargeback amount against the month before."""
    return _monthly_growth(view).select("month", "amount", "mom_growth")


def forecast_next_month(view: DataFrame, days: int = 90) -> DataFrame:
    """(Trailing 90-day chargeback amount at month end / 3) x (1 + that month's growth)."""
    g = _monthly_growth(view, days)
    return g.select("month", "trailing_90d",
                    (F.col("trailing_90d") / 3 * (1 + F.col("mom_growth"))).alias("forecast"))


def days_to_file_histogram(chargebacks: DataFrame, width: int = 5) -> DataFrame:
    """Chargebacks per ``width``-day bucket of filing delay (negative delays kept)."""
    bucket = (F.floor(F.col("days_to_file") / width) * width).cast("int")
    return chargebacks.filter(F.col("days_to_file").isNotNull()) \
        .groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("chargebacks"))


# ---- over mv_daily_kpis ------------------------------------------------------------------

def executive_rates(view: DataFrame, where=None) -> DataFrame:
    """Platform fraud rate; the dashboard's detection rate (the same ratio, as defined by the
    report); and the decision-based detection rate weighted by fraud count."""
    v = view if where is None else view.filter(where)
    fraud_rate = safe_ratio(F.sum("fraud_count"), F.sum("total_transactions"))
    has_rate = F.col("detection_rate").isNotNull()
    decision = safe_ratio(F.sum(F.when(has_rate, F.col("detection_rate") * F.col("fraud_count"))),
                          F.sum(F.when(has_rate, F.col("fraud_count"))))
    return v.agg(fraud_rate.alias("platform_fraud_rate"), fraud_rate.alias("detection_rate"),
                 decision.alias("decision_detection_rate"))


def latency_and_volume(view: DataFrame, where=None) -> DataFrame:
    v = view if where is None else view.filter(where)
    return v.groupBy(F.trunc("transaction_date", "month").alias("month")).agg(
        safe_ratio(F.sum(F.col("avg_latency_ms") * F.col("total_transactions")),
                   F.sum("total_transactions")).alias("avg_latency_ms"),
        F.coalesce(F.sum("total_volume"), F.lit(0.0)).alias("daily_volume"))


def kpi_vs_target(view: DataFrame, rules=DASHBOARD) -> DataFrame:
    rates = executive_rates(view)
    return rates.select(
        (F.col("detection_rate") - F.lit(rules.detection_target)).alias("detection_gap"),
        (F.lit(rules.chargeback_rate_target) - F.col("platform_fraud_rate")).alias("fraud_rate_gap"),
        F.lit(rules.detection_target).alias("detection_target"),
        F.lit(rules.false_positive_target).alias("false_positive_target"),
        F.lit(rules.chargeback_rate_target).alias("chargeback_rate_target"),
        F.lit(rules.latency_target_ms).alias("latency_target_ms"))


def chargeback_outcomes_by_reason(chargebacks: DataFrame) -> DataFrame:
    """Dispute outcomes per reason code: chargebacks won, lost and still open (open or
    pending), amounts won and lost, the win rate over decided ones, and the mean days from
    filing to resolution. Status is compared after trimming and lower-casing."""
    status = F.lower(F.trim(F.col("status")))
    decided = status.isin("won", "lost")
    won, lost = status == "won", status == "lost"
    days = F.when(decided, F.datediff("resolution_date", "chargeback_date"))
    out = chargebacks.groupBy("reason_code").agg(
        F.count(F.lit(1)).alias("chargebacks"),
        F.count_if(won).alias("won"),
        F.count_if(lost).alias("lost"),
        F.count_if(status.isin("open", "pending")).alias("open"),
        F.coalesce(F.sum(F.when(won, F.col("amount_usd"))), F.lit(0.0)).alias("won_amount"),
        F.coalesce(F.sum(F.when(lost, F.col("amount_usd"))), F.lit(0.0)).alias("lost_amount"),
        F.avg(days).alias("avg_days_to_resolution"))
    return out.withColumn("win_rate", safe_ratio(F.col("won"), F.col("won") + F.col("lost"))) \
        .select("reason_code", "chargebacks", "won", "lost", "open", "won_amount", "lost_amount",
                "win_rate", "avg_days_to_resolution")


def dashboard_cards(overview: DataFrame, trends: DataFrame, kpis: DataFrame) -> DataFrame:
    """``dashboard, card, value``: the headline numbers of the three dashboards, from their stored views.

    Ratios divide sums and are 0 without a divisor. A missing average adds nothing to a weighted one, but
    its weight counts.
    """
    total = lambda name: F.coalesce(F.sum(name).cast("double"), F.lit(0.0))
    ratio = lambda above, below: safe_ratio(F.sum(above), F.sum(below))
    weighted = lambda name, weight: safe_ratio(F.sum(F.col(name) * F.col(weight)), F.sum(weight))
    dashboards = {
        "fraud_operations": (overview, {
            "total_transactions": total("total_transactions"), "total_volume": total("total_volume"),
            "high_risk_rate": ratio("high_risk_count", "total_transactions"), "chargeback_rate": ratio("chargeback_volume", "total_volume")}),
        "chargebacks": (trends, {
            "total_chargebacks": total("chargeback_count"), "chargeback_amount": total("chargeback_amount"),
            "avg_days_to_file": weighted("avg_days_to_file", "chargeback_count")}),
        "executive": (kpis, {
            "total_transactions": total("total_transactions"), "total_volume": total("total_volume"),
            "detection_rate": ratio("fraud_count", "total_transactions"), "fraud_rate": ratio("fraud_count", "total_transactions"),
            "avg_latency_ms": weighted("avg_latency_ms", "total_transactions")}),
    }
    cards = None
    for dashboard, (view, values) in dashboards.items():
        row = view.agg(*[value.alias(card) for card, value in values.items()])
        part = row.select(F.inline(F.array(*[F.struct(F.lit(dashboard).alias("dashboard"), F.lit(card).alias("card"), F.col(card).alias("value"))
                                             for card in values])))
        cards = part if cards is None else cards.union(part)
    return cards
