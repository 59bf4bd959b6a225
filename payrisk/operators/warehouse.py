"""Warehouse maintenance: typed staging, insert-only merge, chargeback flags, stored views,
calendar and versioned merchant dimensions, row-level restriction."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from payrisk import schemas
from payrisk.functions import safe_ratio
from payrisk.rules import GOLD, SCORING, WAREHOUSE

AMOUNT_TYPE = T.DecimalType(12, 2)
SCORE_TYPE = T.DecimalType(5, 4)


def _now(now) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


# ---- staging and facts ------------------------------------------------------------------

def stage_transactions(silver: DataFrame, rules=WAREHOUSE) -> tuple[DataFrame, DataFrame]:
    """Silver rows in the typed staging shape, matched by column name.

    Returns ``(staged, rejected)``. A row is rejected when a non-null value does not fit its
    staging type: NaN or an out-of-range number for the decimals (rounded half up), or text
    longer than the column limit. ``rejected`` keeps the silver row plus ``reject_reason``.
    """
    amount = F.col("amount_usd").try_cast(AMOUNT_TYPE)
    score = F.col("fraud_score").try_cast(SCORE_TYPE)
    problems = [
        F.when(F.col("amount_usd").isNotNull() & amount.isNull(),
               F.lit("amount_usd does not fit decimal(12,2)")),
        F.when(F.col("fraud_score").isNotNull() & score.isNull(),
               F.lit("fraud_score does not fit decimal(5,4)")),
    ] + [F.when(F.length(name) > limit, F.lit(f"{name} longer than {limit} characters"))
         for name, limit in rules.text_limits]
    reason = F.concat_ws("; ", *problems)
    checked = silver.withColumns({"_amount": amount, "_score": score, "_reason": reason})
    staged = checked.filter(F.col("_reason") == "").select(*[
        F.col("_amount").alias(f.name) if f.name == "amount_usd"
        else F.col("_score").alias(f.name) if f.name == "fraud_score"
        else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schemas.STAGING.fields])
    rejected = checked.filter(F.col("_reason") != "").select(
        *schemas.SILVER_COLUMNS, F.col("_reason").alias("reject_reason"))
    return staged, rejected


def empty_facts(spark: SparkSession) -> DataFrame:
    types = {f.name: f.dataType for f in schemas.STAGING.fields}
    types["chargeback_flag"] = T.BooleanType()
    return spark.createDataFrame([], T.StructType([T.StructField(c, types[c]) for c in schemas.FACT_COLUMNS]))


def append_new(target: DataFrame | None, staged: DataFrame, key: str = "transaction_id", now=None,
               defaults: dict | None = None, unique_keys: bool = False) -> DataFrame:
    """Rows to insert: staged rows whose key the target lacks, one per key, with the default
    columns filled (chargeback flag false, insert time). Existing rows are never changed.

    Unless ``unique_keys`` says the staged rows are already one per key (as silver is), they
    are first reduced to one per key (smallest row), so a batch that repeats a key inserts it
    once. The anti join against the target keeps only unseen keys; ``target=None`` stands for
    an empty table and skips it.
    """
    defaults = {"chargeback_flag": F.lit(False), "ingestion_ts": _now(now)} if defaults is None else defaults
    cols = [c for c in staged.columns if c != key]
    one = staged
    if not unique_keys:
        one = staged.groupBy(key).agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("_r")) \
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])
    fresh = one if target is None else one.join(target.select(key), key, "left_anti")
    out = fresh.withColumns(defaults)
    if target is None:
        return out
    ordered = [c for c in target.columns if c in out.columns]
    return out.select(*ordered, *[c for c in out.columns if c not in ordered])


def apply_chargebacks(facts: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Set ``chargeback_flag`` and ``is_fraudulent`` true where a chargeback names the
    transaction and the flag is false. A null flag is never touched; status is ignored;
    chargebacks of unknown transactions change nothing. Idempotent."""
    ids = chargebacks.select(F.col("transaction_id").alias("_cb_id")).distinct() \
        .withColumn("_has_cb", F.lit(True))
    joined = facts.join(ids, facts["transaction_id"] == ids["_cb_id"], "left")
    hit = (F.col("chargeback_flag") == F.lit(False)) & F.col("_has_cb").isNotNull()
    return joined.withColumns({
        "is_fraudulent": F.when(hit, F.lit(True)).otherwise(F.col("is_fraudulent")),
        "chargeback_flag": F.when(hit, F.lit(True)).otherwise(F.col("chargeback_flag")),
        "_touched": hit,
    }).drop("_cb_id", "_has_cb")


def dedup_chargebacks(chargebacks: DataFrame, latest: bool = False) -> DataFrame:
    """One row per chargeback_id: repeated deliveries count once, as first received or, with
    ``latest``, as last received."""
    cols = [c for c in chargebacks.columns if c not in ("chargeback_id",)]
    order = F.struct(F.col("received_at").alias("_k"), *[F.col(c) for c in cols])
    return chargebacks.groupBy("chargeback_id").agg((F.max if latest else F.min)(order).alias("_r")) \
        .select("chargeback_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


CHARGEBACK_TEXT_LIMITS = (("chargeback_id", 36), ("transaction_id", 36), ("reason_code", 10), ("status", 20))


def stage_chargebacks(chargebacks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(staged, rejected)``: deliveries in the typed fact shape, one per chargeback, the first received.

    A delivery whose values don't fit is rejected, with ``reject_reason``, and doesn't stand in the way of
    a later one.
    """
    amount = F.col("amount_usd").try_cast(AMOUNT_TYPE)
    problems = [F.when(F.col("amount_usd").isNotNull() & amount.isNull(), "amount_usd does not fit decimal(12,2)"),
                *[F.when(F.length(name) > limit, f"{name} longer than {limit} characters") for name, limit in CHARGEBACK_TEXT_LIMITS]]
    checked = chargebacks.withColumn("reject_reason", F.concat_ws("; ", *problems))
    order = ["received_at", "chargeback_date", "transaction_id", "reason_code", "amount_usd", "status", "resolution_date", "days_to_file"]
    row = F.struct(*[part for c in order for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    first = checked.filter("reject_reason = ''").groupBy("chargeback_id").agg(F.min(row).alias("r")).select("chargeback_id", "r.*")
    staged = first.withColumn("amount_usd", amount).select(*[c for c in schemas.CHARGEBACK_FACTS.fieldNames() if c != "ingestion_ts"])
    return staged, checked.filter("reject_reason != ''")


def stage_alerts(decisions: DataFrame, threshold: float = SCORING.hold_at) -> tuple[DataFrame, DataFrame]:
    """``(staged, rejected)``: alerts in the typed fact shape, one per transaction, the first to arrive.

    Analysts' columns start out null. An alert without arrival time or with too long an id is rejected,
    with ``reject_reason``.
    """
    raised = decisions.filter((F.col("transaction_id") != "unknown") & (F.col("fraud_score") >= threshold)).withColumn(
        "reject_reason", F.concat_ws("; ", F.when(F.col("arrival_ts").isNull(), "no arrival time"),
                                     F.when(F.length("transaction_id") > 36, "transaction_id longer than 36 characters")))
    first = raised.filter("reject_reason = ''").groupBy("transaction_id").agg(
        F.min(F.struct("arrival_ts", (-F.col("fraud_score")).alias("falling"))).alias("r"))
    values = {"alert_id": F.md5("transaction_id"), "transaction_id": F.col("transaction_id"), "alert_ts": F.col("r.arrival_ts"),
              "fraud_score": -F.col("r.falling"), "alert_threshold": F.lit(threshold)}
    staged = first.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in schemas.ALERT_FACTS if f.name != "ingestion_ts"])
    return staged, raised.filter("reject_reason != ''").select("transaction_id", "fraud_score", "arrival_ts", "reject_reason")


# ---- stored views ------------------------------------------------------------------------

def _since(as_of, days: int) -> Column:
    return F.date_sub(F.lit(as_of).cast("date"), days)


def mv_fraud_overview(facts: DataFrame, merchants: DataFrame, as_of, rules=WAREHOUSE,
                      gold=GOLD) -> DataFrame:
    """Recent facts (date >= as_of - 90) joined to the current merchants, by day, category,
    risk tier and channel."""
    recent = facts.filter(F.col("transaction_date") >= _since(as_of, rules.overview_days))
    dims = merchants.select("merchant_id", "category_name", "risk_tier")
    joined = recent.join(dims, "merchant_id", "inner")
    flagged = F.col("chargeback_flag") == F.lit(True)
    agg = joined.groupBy("transaction_date", "category_name", "risk_tier", "channel").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount_usd").alias("_volume"),
        F.count_if(F.col("fraud_score") > F.lit(gold.high_risk_above)).alias("high_risk_count"),
        F.avg(F.col("fraud_score").cast("double")).alias("avg_fraud_score"),
        F.sum(F.when(flagged, F.col("amount_usd"))).alias("_cb_volume"),
        F.count_if(flagged).alias("_cb_rows"),
    )
    return agg.select(
        "transaction_date", "category_name", "risk_tier", "channel", "total_transactions",
        F.col("_volume").cast("double").alias("total_volume"), "high_risk_count",
        "avg_fraud_score",
        F.coalesce(F.col("_cb_volume").cast("double"), F.lit(0.0)).alias("chargeback_volume"),
        safe_ratio(F.col("_cb_rows"), F.col("total_transactions")).alias("chargeback_rate"))


def mv_chargeback_trends(chargebacks: DataFrame, facts: DataFrame, as_of, rules=WAREHOUSE
                         ) -> DataFrame:
    """Chargebacks (one per id) joined to facts dated as_of - 180 onward, by transaction day,
    country and reason; the median is exact and interpolated."""
    cbs = dedup_chargebacks(chargebacks).select(
        "chargeback_id", "transaction_id", "reason_code",
        F.col("amount_usd").alias("cb_amount"), "days_to_file")
    recent = facts.filter(F.col("transaction_date") >= _since(as_of, rules.chargeback_days)) \
        .select("transaction_id", "transaction_date", "country_code")
    joined = cbs.join(recent, "transaction_id", "inner")
    return joined.groupBy("transaction_date", "country_code", "reason_code").agg(
        F.count_distinct("chargeback_id").alias("chargeback_count"),
        F.sum("cb_amount").alias("chargeback_amount"),
        F.avg("days_to_file").alias("avg_days_to_file"),
        F.percentile(F.col("days_to_file").cast("double"), F.lit(0.5)).alias("median_days_to_file"))


def mv_daily_kpis(facts: DataFrame, as_of, rules=WAREHOUSE) -> DataFrame:
    """Recent facts by day: volume, fraud rate, decision-based detection rate, latency."""
    recent = facts.filter(F.col("transaction_date") >= _since(as_of, rules.overview_days))
    fraud = F.col("is_fraudulent") == F.lit(True)
    caught = fraud & F.col("fraud_decision").isin("held", "declined")
    agg = recent.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount_usd").alias("_volume"),
        F.count_if(fraud).alias("fraud_count"),
        F.count_if(caught).alias("_caught"),
        F.avg(F.col("processing_latency_ms").cast("double")).alias("avg_latency_ms"),
    )
    return agg.select(
        "transaction_date", "total_transactions", F.col("_volume").cast("double").alias("total_volume"),
        "fraud_count", safe_ratio(F.col("fraud_count"), F.col("total_transactions")).alias("fraud_rate"),
        safe_ratio(F.col("_caught"), F.col("fraud_count"), default=None).alias("detection_rate"),
        "avg_latency_ms")


# ---- dimensions --------------------------------------------------------------------------

def dim_date(spark: SparkSession, start="2020-01-01", days: int = 4018) -> DataFrame:
    """Calendar rows from ``start``: year, quarter, month, names, ISO week, weekday with
    Sunday = 0, weekend flag; holidays are not modelled (always false)."""
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("date_key"))
    dow = (F.dayofweek("date_key") - 1)
    return base.select(
        "date_key",
        F.year("date_key").cast("short").alias("year"),
        F.quarter("date_key").cast("short").alias("quarter"),
        F.month("date_key").cast("short").alias("month"),
        F.date_format("date_key", "MMMM").alias("month_name"),
        F.weekofyear("date_key").cast("short").alias("week_of_year"),
        dow.cast("short").alias("day_of_week"),
        F.date_format("date_key", "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"))


SCD2_ATTRIBUTES = ("merchant_name", "category_code", "category_name", "risk_tier",
                   "country_code", "city")


def scd2_merge(merchants: DataFrame, updates: DataFrame, rules=WAREHOUSE) -> DataFrame:
    """Versioned merchant dimension from the snapshot and the change feed.

    Each merchant starts with its snapshot row (from its onboarding date); updates apply in
    order of effective date, then arrival, then update id, and per merchant and date only the
    last counts. A state equal to the open version (nulls equal) changes nothing; otherwise
    the open version closes at the update's date and a new one opens. Validity is half-open
    with an open end of 9999-12-31. Recomputed whole, so a rerun gives the same table.
    """
    attrs = list(SCD2_ATTRIBUTES)
    start = merchants.select(
        "merchant_id", *[F.col(a) for a in attrs if a != "country_code"],
        F.col("country").alias("country_code"),
        F.col("onboarding_date").alias("effective_from"),
        F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("_received"),
        F.lit(None).cast("long").alias("_update_id"))
    changes = updates.select(
        "merchant_id", *[F.col(a) for a in attrs if a != "country_code"], "country_code",
        F.col("effective_date").alias("effective_from"), F.lit(1).alias("_src"),
        F.col("received_at").alias("_received"), F.col("update_id").alias("_update_id"))
    states = start.unionByName(changes)
    # Last state per merchant and date: updates beat the snapshot, later arrival beats earlier.
    order = F.struct("_src", "_received", "_update_id", *attrs)
    last = states.groupBy("merchant_id", "effective_from").agg(F.max(order).alias("_r")) \
        .select("merchant_id", "effective_from", *[F.col(f"_r.{a}").alias(a) for a in attrs])
    w = Window.partitionBy("merchant_id").orderBy("effective_from")
    same_as_prev = F.lit(True)
    for a in attrs:
        same_as_prev = same_as_prev & F.col(a).eqNullSafe(F.lag(a).over(w))
    changed = last.withColumn("_same", F.coalesce(same_as_prev, F.lit(False))) \
        .filter(~F.col("_same")).drop("_same")
    open_end = F.lit(rules.open_end).cast("date")
    versions = changed.withColumn("effective_to", F.coalesce(F.lead("effective_from").over(w), open_end))
    return versions.select(
        F.xxhash64("merchant_id", "effective_from").alias("merchant_sk"),
        "merchant_id", *attrs, "effective_from", "effective_to",
        (F.col("effective_to") == open_end).alias("is_current"))


# ---- row-level restriction ---------------------------------------------------------------

def normalised_grants(grants: DataFrame) -> DataFrame:
    return grants.withColumn("role", F.lower(F.regexp_replace("role", r"^\s+|\s+$", "")))


def restrict_rows(facts: DataFrame, grants: DataFrame, user: str) -> DataFrame:
    """The fact rows ``user`` may see: analysts everything, regional managers their granted
    countries, finance nothing. A filter for serving, not an access control by itself."""
    g = normalised_grants(grants).filter(F.col("user_name") == user)
    if not g.filter(F.col("role") == "analyst").isEmpty():
        return facts
    countries = g.filter((F.col("role") == "regional_manager") & F.col("country_code").isNotNull()) \
        .select("country_code").distinct()
    return facts.join(countries, "country_code", "left_semi")


def visible_rows(facts: DataFrame, grants: DataFrame) -> DataFrame:
    """Number of fact rows each distinct user may see, without materialising any pairs:
    facts are counted per country once, then joined to the (user, country) grants."""
    g = normalised_grants(grants)
    per_country = facts.groupBy("country_code").agg(F.count(F.lit(1)).alias("rows")).persist()
    total = per_country.agg(F.sum("rows")).first()[0] or 0
    manager = g.filter(F.col("role") == "regional_manager").select("user_name", "country_code") \
        .dropna().distinct()
    by_manager = manager.join(per_country, "country_code", "inner").groupBy("user_name") \
        .agg(F.sum("rows").alias("_m"))
    users = g.groupBy("user_name").agg(F.max((F.col("role") == "analyst").cast("int")).alias("_analyst"))
    out = users.join(by_manager, "user_name", "left")
    return out.select(
        "user_name",
        F.when(F.col("_analyst") == 1, F.lit(total))
        .otherwise(F.coalesce("_m", F.lit(0))).cast("bigint").alias("visible_rows"))
