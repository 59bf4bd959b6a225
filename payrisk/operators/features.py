"""Derived transaction features and merchant-level analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payrisk.functions import safe_ratio
from payrisk.operators.warehouse import dedup_chargebacks
from payrisk.rules import WAREHOUSE

MICROS_PER_HOUR = 3600 * 1_000_000
VELOCITY_WINDOWS = (("txn_count_1h", 1), ("txn_count_24h", 24), ("txn_count_7d", 24 * 7))


def _is_fraud() -> Column:
    return F.col("is_fraudulent") == F.lit(True)


# ---- enrichment --------------------------------------------------------------------------

def chargeback_outcomes(chargebacks: DataFrame) -> DataFrame:
    """Per transaction id: distinct chargebacks, their summed amount, the first filing date."""
    cbs = dedup_chargebacks(chargebacks)
    return cbs.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("chargeback_count"),
        F.sum("amount_usd").alias("chargeback_amount"),
        F.min("chargeback_date").alias("first_chargeback_date"))


def enrich_transactions(silver: DataFrame, merchants: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Silver rows with merchant attributes and chargeback outcomes; the row count never
    changes (merchants are unique per id; chargebacks are aggregated per transaction first)."""
    dims = merchants.select("merchant_id", "category_name",
                            F.col("risk_tier").alias("merchant_risk_tier"),
                            F.col("country").alias("merchant_country"))
    base = silver.select("transaction_id", "transaction_date", "merchant_id", "amount_usd",
                         "is_fraudulent")
    out = base.join(dims, "merchant_id", "left") \
        .join(chargeback_outcomes(chargebacks), "transaction_id", "left")
    return out.select(
        "transaction_id", "transaction_date", "merchant_id", "amount_usd", "is_fraudulent",
        "category_name", "merchant_risk_tier", "merchant_country",
        F.coalesce("chargeback_count", F.lit(0)).cast("bigint").alias("chargeback_count"),
        "chargeback_amount", "first_chargeback_date")


# ---- card velocity -----------------------------------------------------------------------

def velocity_features(silver: DataFrame, block_minutes: int = 14 * 24 * 60, keep: tuple = ()) -> DataFrame:
    """Transactions of the same card in the trailing 1 h, 24 h and 7 days, (t - w, t], the row
    itself and rows at the same instant included. Columns named in ``keep`` come along.

    The count of a window is the number of the card's rows so far less those that have left the window: two
    running counts, linear, where a sliding frame would be counted anew for each row. A single card can carry
    a large share of traffic (a test card, an empty token), so its rows are counted by blocks of time. A row
    moves once with all it holds, and as card and time alone to each later block that its longest window
    reaches: shorter blocks spread a busy card further and make more such copies.
    """
    block, longest = block_minutes * 60 * 1_000_000, max(hours for _, hours in VELOCITY_WINDOWS) * MICROS_PER_HOUR
    start = lambda at: at - F.pmod(at, F.lit(block))
    own = F.col("block") <= F.col("at")
    rows = silver.withColumn("at", F.unix_micros("transaction_ts")).withColumn(
        "block", F.explode(F.sequence(start(F.col("at")), start(F.col("at") + longest - 1), F.lit(block)))).select(
        "card_token", "block", "at", *[F.when(own, F.col(c)).alias(c) for c in ("transaction_id", *keep)])
    card = Window.partitionBy("card_token", "block").orderBy("at")
    until = lambda hours: F.count(F.lit(1)).over(card.rangeBetween(Window.unboundedPreceding, -hours * MICROS_PER_HOUR))
    counted = rows.select("*", *[(until(0) - until(hours)).alias(name) for name, hours in VELOCITY_WINDOWS])
    return counted.filter(own).select("transaction_id", "card_token", F.timestamp_micros("at").alias("transaction_ts"),
                                      *[name for name, _ in VELOCITY_WINDOWS], *keep)


# ---- rolling merchant risk ---------------------------------------------------------------

def rolling_merchant_risk(silver: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant and each date it trades: metrics over the ``days`` days ending that date.

    Counts and sums come from a daily pre-aggregate and a range frame. The exact distinct
    card count avoids exploding rows per window: each card's trading days become disjoint
    coverage segments [d, min(d + days - 1, next day - 1)], and the number of cards covering a
    date is a running sum of +1/-1 segment edges per merchant.
    """
    # One aggregate per (merchant, card, day) feeds both the daily sums and the card-days.
    card_days = silver.groupBy("merchant_id", "card_token", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("vol"),
        F.count_if(_is_fraud()).alias("fraud"))
    daily = card_days.groupBy("merchant_id", "transaction_date").agg(
        F.sum("n").alias("n"), F.sum("vol").alias("vol"), F.sum("fraud").alias("fraud"))
    w = Window.partitionBy("merchant_id").orderBy(F.unix_date("transaction_date")) \
        .rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "merchant_id", F.col("transaction_date").alias("window_end"),
        F.sum("n").over(w).alias("total_transactions"),
        F.sum("vol").over(w).alias("total_volume"),
        F.sum("fraud").over(w).alias("fraud_count"))

    wc = Window.partitionBy("merchant_id", "card_token").orderBy("transaction_date")
    seg_end = F.least(F.date_add("transaction_date", days - 1),
                      F.coalesce(F.date_sub(F.lead("transaction_date").over(wc), 1),
                                 F.date_add("transaction_date", days - 1)))
    segs = card_days.select("merchant_id", F.col("transaction_date").alias("start"),
                            F.date_add(seg_end, 1).alias("stop"))
    edges = segs.select("merchant_id", F.inline(F.array(
        F.struct(F.col("start").alias("d"), F.lit(1).alias("delta")),
        F.struct(F.col("stop").alias("d"), F.lit(-1).alias("delta")))))
    net = edges.groupBy("merchant_id", "d").agg(F.sum("delta").alias("delta"))
    wr = Window.partitionBy("merchant_id").orderBy("d") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covering = net.select("merchant_id", F.col("d").alias("window_end"),
                          F.sum("delta").over(wr).alias("unique_cards"))
    out = rolled.join(covering, ["merchant_id", "window_end"], "left")
    return out.select(
        "merchant_id", "window_end", F.col("total_transactions").cast("bigint"),
        "total_volume", F.col("fraud_count").cast("bigint"),
        safe_ratio(F.col("fraud_count"), F.col("total_transactions")).alias("fraud_rate"),
        F.col("unique_cards").cast("bigint"))


# ---- BIN aggregates ----------------------------------------------------------------------

def card_bin(token: Column) -> Column:
    """Second underscore-separated part of a card token ('' when there is none)."""
    return F.coalesce(F.split_part(token, F.lit("_"), F.lit(2)), F.lit(""))


def fraud_by_card_bin(silver: DataFrame, bins: DataFrame) -> DataFrame:
    """Daily aggregates by merchant, BIN and channel with the BIN's brand and type. The
    aggregate runs first so the (proven small) BIN table joins to far fewer rows."""
    agg = silver.groupBy("transaction_date", "merchant_id",
                         card_bin(F.col("card_token")).alias("bin_prefix"), "channel").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount_usd").alias("total_volume"),
        F.count_if(_is_fraud()).alias("fraud_count"),
        F.avg("fraud_score").alias("avg_fraud_score"))
    b = bins.select("bin_prefix", "card_brand", "card_type")
    out = agg.join(b, "bin_prefix", "left")
    return out.select("transaction_date", "merchant_id", "bin_prefix", "channel", "card_brand",
                      "card_type", "total_transactions", "total_volume", "fraud_count",
                      "avg_fraud_score")


# ---- chargeback matching -----------------------------------------------------------------

def match_chargebacks(chargebacks: DataFrame, silver: DataFrame,
                      lookback_days: int = WAREHOUSE.chargeback_lookback_days) -> DataFrame:
    """One row per chargeback id, linked to its transaction when the filing lag is 0 to
    ``lookback_days`` days; unmatched chargebacks are kept and marked."""
    cbs = dedup_chargebacks(chargebacks).select("chargeback_id", "transaction_id", "chargeback_date")
    tx = silver.select("transaction_id", "transaction_date", "merchant_id",
                       F.col("amount_usd").alias("transaction_amount"))
    joined = cbs.join(tx, "transaction_id", "left")
    lag = F.datediff("chargeback_date", "transaction_date")
    return joined.select(
        "chargeback_id", "transaction_id", "transaction_date", lag.alias("lag_days"),
        F.coalesce((lag >= 0) & (lag <= lookback_days), F.lit(False)).alias("matched"),
        "merchant_id", "transaction_amount")


# ---- threshold sweep ---------------------------------------------------------------------

DEFAULT_THRESHOLDS = tuple(round(0.05 * i, 2) for i in range(1, 20))


def threshold_sweep(silver: DataFrame, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Detection against false positives for each flagging threshold on the stored score,
    all thresholds counted in one aggregate pass (no join to a threshold table)."""
    fraud = _is_fraud()
    legit = F.col("is_fraudulent") == F.lit(False)
    aggs = [F.count_if(fraud).alias("actual_fraud")]
    for i, t in enumerate(thresholds):
        flagged = F.col("fraud_score") > F.lit(float(t))
        aggs += [F.count_if(flagged).alias(f"f{i}"), F.count_if(flagged & fraud).alias(f"d{i}"),
                 F.count_if(flagged & legit).alias(f"p{i}")]
    one = silver.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"f{i}").alias("total_flagged"),
                              F.col(f"d{i}").alias("detected"), F.col(f"p{i}").alias("false_positives"),
                              F.col("actual_fraud").alias("actual_fraud"))
                     for i, t in enumerate(thresholds)])
    out = one.select(F.inline(rows))
    return out.withColumns({
        "detection_rate": safe_ratio(F.col("detected"), F.col("actual_fraud")),
        "false_positive_rate": safe_ratio(F.col("false_positives"), F.col("total_flagged")),
    })


# ---- approximate statistics --------------------------------------------------------------

def approx_unique_cards(silver: DataFrame, log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct cards per merchant (mergeable, fixed memory): within 1 of the true
    number for small merchants, within about 1% for large ones."""
    return silver.groupBy("merchant_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("card_token", log_buckets)).cast("bigint").alias("approx_unique_cards"))


def approx_latency_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("processing_latency_ms", [0.5, 0.95, 0.99], accuracy)
    return silver.groupBy("transaction_date").agg(q.alias("q")).select(
        "transaction_date", F.col("q")[0].cast("int").alias("p50_latency_ms"),
        F.col("q")[1].cast("int").alias("p95_latency_ms"),
        F.col("q")[2].cast("int").alias("p99_latency_ms"))


# ---- tier drift --------------------------------------------------------------------------

def tier_drift(profiles: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchants whose computed tier differs from the tier the scorer uses (null differs)."""
    m = merchants.select("merchant_id", F.col("risk_tier").alias("assigned_tier"))
    p = profiles.select("merchant_id", F.col("computed_risk_tier").alias("computed_tier"),
                        "fraud_rate", "total_transactions")
    joined = p.join(m, "merchant_id", "inner")
    return joined.filter(~F.col("computed_tier").eqNullSafe(F.col("assigned_tier"))).select(
        "merchant_id", "assigned_tier", "computed_tier", "fraud_rate", "total_transactions")


# ---- as-of join to a versioned dimension -------------------------------------------------

def as_of_join(facts: DataFrame, versions: DataFrame, key: str, date_col: str,
               valid_from: str = "effective_from", valid_to: str = "effective_to",
               bucket_days: int = 31, dated: DataFrame | None = None) -> DataFrame:
    """Attach to each fact row the version of ``key`` valid on its date (half-open validity),
    or nulls when none is. Row count never changes.

    A range join done as an equi-join: facts get a time bucket of ``bucket_days``; each version
    is copied into every bucket it overlaps within the facts' date span (so an open-ended
    version is copied a bounded number of times). Joining on (key, bucket) spreads a hot key
    over its buckets, and each fact meets only the few versions that overlap its bucket.
    The span is read from ``dated``, if given: rows with the same dates that are cheaper to read.
    """
    span = (facts if dated is None else dated).agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    lo = F.lit(span["lo"] or "1970-01-01").cast("date")
    hi = F.lit(span["hi"] or "1970-01-01").cast("date")
    bucket = lambda d: F.floor(F.unix_date(d) / bucket_days)
    first = bucket(F.greatest(F.col(valid_from), lo))
    last = bucket(F.least(F.date_sub(F.col(valid_to), 1), hi))
    v = versions.filter((F.col(valid_from) <= hi) & (F.col(valid_to) > lo))
    v = v.select(*[F.col(c).alias(f"_v_{c}") if c == key else F.col(c) for c in versions.columns],
                 F.explode(F.sequence(first, last)).alias("_vb"))
    f = facts.withColumn("_fb", bucket(F.col(date_col)))
    cond = ((f[key] == v[f"_v_{key}"]) & (f["_fb"] == v["_vb"])
            & (f[date_col] >= v[valid_from]) & (f[date_col] < v[valid_to]))
    return f.join(v, cond, "left").drop("_fb", "_vb", f"_v_{key}")


def merchant_version_at_transaction(silver: DataFrame, dim_merchants: DataFrame) -> DataFrame:
    """Each silver transaction with the merchant attributes in force on its date."""
    dims = dim_merchants.select("merchant_id", "merchant_sk", "risk_tier", "category_name",
                                "effective_from", "effective_to", "is_current")
    base = silver.select("transaction_id", "transaction_date", "merchant_id")
    out = as_of_join(base, dims, "merchant_id", "transaction_date")
    return out.select("transaction_id", "transaction_date", "merchant_id", "merchant_sk",
                      "risk_tier", "category_name", "effective_from",
                      F.col("is_current").alias("version_is_current"))


# ---- point-in-time merchant chargeback rate ----------------------------------------------

def merchant_chargeback_rate_daily(silver: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Per merchant and day: transactions made and chargebacks filed before that day, and their
    ratio. Chargebacks count on their filing date, so the value on a day uses only what was known
    when it began (a feature safe to join to that day's transactions).

    Daily counts are aggregated first and unioned, so the running sums scan one row per
    merchant and active day, however many transactions a merchant has.
    """
    tx = silver.groupBy("merchant_id", F.col("transaction_date").alias("date")).agg(
        F.count(F.lit(1)).alias("tx"))
    cb = dedup_chargebacks(chargebacks).select("transaction_id", F.col("chargeback_date").alias("date"))
    owners = silver.select("transaction_id", "merchant_id")
    cb_daily = cb.join(owners, "transaction_id", "inner").groupBy("merchant_id", "date").agg(
        F.count(F.lit(1)).alias("cb"))
    both = tx.withColumn("cb", F.lit(0).cast("bigint")).unionByName(
        cb_daily.withColumn("tx", F.lit(0).cast("bigint")))
    per_day = both.groupBy("merchant_id", "date").agg(F.sum("tx").alias("tx"), F.sum("cb").alias("cb"))
    w = Window.partitionBy("merchant_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(w), F.lit(0)).cast("bigint")
    out = per_day.select("merchant_id", "date", before("tx").alias("transactions_to_date"),
                         before("cb").alias("chargebacks_to_date"))
    return out.withColumn("chargeback_rate_to_date",
                          safe_ratio(F.col("chargebacks_to_date"), F.col("transactions_to_date")))
