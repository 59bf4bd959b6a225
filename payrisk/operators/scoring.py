"""Rule scoring shared by batch and stream: decode envelopes, look up merchant risk, score,
decide, and keep decision records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk import schemas
from payrisk.functions import decision_for, parse_event_time, rule_score
from payrisk.rules import SCORING, WAREHOUSE, ScoringRules

# Strict base64: standard alphabet, padding only at the end, whole 4-character groups.
BASE64_PATTERN = r"^[A-Za-z0-9+/]*={0,2}$"

# Decimal notation, or the names of the special values; no type suffixes or hexadecimal digits.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|(?i:nan|inf(inity)?))\s*\z"

DECODED_FIELDS = ("transaction_id", "merchant_id", "channel")


def records(batches: DataFrame) -> DataFrame:
    """One row per record of each delivery batch (empty batches give no rows)."""
    exploded = batches.select(
        "batch_id", "shard_id", "received_at",
        F.posexplode("records").alias("record_index", "r"))
    return exploded.select(
        "batch_id", "shard_id", "received_at", "record_index",
        F.col("r.kinesis.sequence_number").alias("sequence_number"),
        F.col("r.kinesis.partition_key").alias("partition_key"),
        F.col("r.kinesis.data").alias("data"),
        F.col("r.kinesis.arrival_ts").alias("arrival_ts"))


def strict_base64(data: Column) -> Column:
    return data.rlike(BASE64_PATTERN) & (F.length(data) % 4 == 0)


def payload_text(data: Column, is_base64: Column | None = None) -> Column:
    """UTF-8 text of a base64 payload; null when it is not strict base64 or not UTF-8."""
    ok = strict_base64(data) if is_base64 is None else is_base64
    raw = F.when(ok, F.try_to_binary(data, F.lit("base64")))
    return F.try_validate_utf8(raw.cast("string"))


def payload_map(text: Column) -> Column:
    """Top-level JSON object as a text map (nested values stay JSON text); null otherwise.

    The parser ignores whatever follows a value, so the text is read as the first of two list
    elements: anything behind the object then breaks the list.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end":""}]')), "array<map<string,string>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.get(F.transform(F.array(pair), lambda p: F.when(F.size(p) == 2, F.get(p, F.lit(0)))), F.lit(0))


def converted(text: Column, dtype: T.DataType) -> Column:
    """A JSON value, given as text, in its declared type; null if it isn't one.

    Numbers may be written as text, whole numbers also as 12.0. Text takes any single value.
    """
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    if isinstance(dtype, T.StringType):
        return F.when(F.json_object_keys(text).isNull() & F.json_array_length(text).isNull(), text)
    if isinstance(dtype, T.TimestampType):
        return parse_event_time(text)
    if isinstance(dtype, T.BooleanType):
        return F.when(text.rlike(r"(?i)^\s*(true|false)\s*\z"), text.try_cast("boolean"))
    if isinstance(dtype, T.IntegerType):
        return F.when(number == F.rint(number), number.try_cast("int"))
    return number


def converts(obj: Column, declared: dict) -> Column:
    """Whether every declared value of a JSON map that isn't null converts to its type."""
    fits = F.lit(True)
    for name, dtype in declared.items():
        fits = fits & (obj[name].isNull() | converted(obj[name], dtype).isNotNull())
    return fits


def typed_records(texts: DataFrame, declared: dict) -> DataFrame:
    """The declared columns of each JSON text in column ``text``, and ``corrupt_text``.

    A text that isn't one JSON object, or holds a value that doesn't convert, is kept as it came in
    ``corrupt_text``; its columns are null. Keys that aren't declared are dropped.
    """
    parsed = texts.select("text", payload_map(F.col("text")).alias("_obj"))
    readable = parsed.withColumn("_ok", F.col("_obj").isNotNull() & converts(F.col("_obj"), declared))
    return readable.select(*[F.when(F.col("_ok"), converted(F.col("_obj")[name], dtype)).alias(name) for name, dtype in declared.items()],
                           F.when(~F.col("_ok"), F.col("text")).alias("corrupt_text"))


def decode_columns(data: Column, is_base64: Column, text: Column, obj: Column) -> dict:
    """Decoded columns of one record from its raw ``data`` and the already computed base64
    check, text and JSON map (each computed once per record by the caller)."""
    amount_text = obj["amount_usd"]
    present = F.map_contains_key(obj, "amount_usd")
    amount = F.when(amount_text.rlike(NUMBER_PATTERN), amount_text.try_cast("double"))
    error = (F.when(data.isNull(), "missing data")
             .when(~is_base64, "invalid base64")
             .when(text.isNull(), "payload is not valid UTF-8")
             .when(obj.isNull(), "payload is not a JSON object")
             .when(present & amount_text.isNull(), "amount_usd is null")
             .when(present & amount.isNull(), "amount_usd is not a number"))
    ok = error.isNull()
    out = {"ok": ok, "error": error}
    for name in DECODED_FIELDS:
        out[name] = F.when(ok, obj[name])
    out["amount_usd"] = F.when(ok, amount)
    out["amount_present"] = F.when(ok, present)
    return out


def with_payload(recs: DataFrame) -> DataFrame:
    """Add the base64 check, decoded text and parsed JSON map as columns, so that the costly
    steps run once per record however many outputs read them."""
    return (recs.withColumn("_b64", strict_base64(F.col("data")))
            .withColumn("_text", payload_text(F.col("data"), F.col("_b64")))
            .withColumn("_obj", payload_map(F.col("_text"))))


def decode_events(batches: DataFrame) -> DataFrame:
    """Every record decoded; unreadable ones carry ``ok`` false and a reason, never an error.

    Keeps the transport columns (shard, partition key, raw data, arrival time) so dead
    letters and landing can reuse the same frame.
    """
    recs = records(batches)
    staged = with_payload(recs)
    cols = decode_columns(F.col("data"), F.col("_b64"), F.col("_text"), F.col("_obj"))
    return staged.select(*recs.columns, *[expr.alias(name) for name, expr in cols.items()])


def decode_events_report(batches: DataFrame) -> DataFrame:
    return decode_events(batches).select(
        "batch_id", "sequence_number", "ok", "error", "transaction_id", "merchant_id", "channel",
        "amount_usd", "amount_present")


def batch_counts(batches: DataFrame) -> DataFrame:
    """Processed and failed records per batch, empty batches included.

    Evaluated inside each batch row with higher-order functions: no explode, no shuffle. The
    text and JSON map of each record are computed once in an inner transform.
    """
    staged = F.transform("records", lambda r: F.struct(
        r["kinesis"]["data"].alias("data"),
        strict_base64(r["kinesis"]["data"]).alias("b64"),
        payload_text(r["kinesis"]["data"]).alias("text")))
    parsed = F.transform(staged, lambda x: F.struct(
        x["data"].alias("data"), x["b64"].alias("b64"), x["text"].alias("text"),
        payload_map(x["text"]).alias("obj")))
    ok_count = F.size(F.filter(parsed, lambda x: decode_columns(x["data"], x["b64"], x["text"], x["obj"])["ok"]))
    return batches.select(
        "batch_id",
        ok_count.cast("bigint").alias("processed"),
        (F.size("records") - ok_count).cast("bigint").alias("errors"))


def merchant_profiles(merchants: DataFrame) -> DataFrame:
    """The scorer's lookup: one row per merchant id with its tier and historical rate."""
    return merchants.select("merchant_id", "risk_tier", "historical_fraud_rate")


def attach_merchant_risk(txns: DataFrame, merchants: DataFrame,
                         rules: ScoringRules = SCORING) -> DataFrame:
    """Add ``known_merchant``, ``risk_tier`` and ``historical_fraud_rate`` by exact merchant id;
    unknown merchants or missing values default to medium risk and 0.03."""
    prof = merchant_profiles(merchants).select(
        F.col("merchant_id").alias("_m_id"), F.lit(True).alias("_known"),
        F.col("risk_tier").alias("_tier"), F.col("historical_fraud_rate").alias("_rate"))
    joined = txns.join(prof, txns["merchant_id"] == prof["_m_id"], "left")
    return joined.withColumns({
        "known_merchant": F.coalesce("_known", F.lit(False)),
        "risk_tier": F.coalesce("_tier", F.lit(rules.default_tier)),
        "historical_fraud_rate": F.coalesce("_rate", F.lit(rules.default_history_rate)),
    }).drop("_m_id", "_known", "_tier", "_rate")


def score_columns(df: DataFrame, channel: str = "channel", amount: str = "amount_usd",
                  rules: ScoringRules = SCORING) -> DataFrame:
    """Add ``score`` and ``decision`` to a frame that already carries the merchant risk."""
    score = rule_score(F.col("risk_tier"), F.col(channel), F.col(amount),
                       F.col("historical_fraud_rate"), rules)
    return df.withColumn("score", score).withColumn("decision", decision_for(F.col("score"), rules))


def score_transactions(silver: DataFrame, merchants: DataFrame,
                       rules: ScoringRules = SCORING) -> DataFrame:
    """Batch rule scoring of silver; the stored score and decision are ignored."""
    scored = score_columns(attach_merchant_risk(silver, merchants, rules), rules=rules)
    return scored


def decision_records(decoded: DataFrame, merchants: DataFrame, now=None,
                     rules: ScoringRules = SCORING, ttl_days: int = WAREHOUSE.decision_ttl_days
                     ) -> DataFrame:
    """The record written to the decision store for each readable event.

    Missing id -> 'unknown', missing merchant or channel -> '', missing amount -> 0 (it also
    scores as 0). ``scored_at`` is the run time as ISO text; ``expires_at`` is 90 days later
    in epoch seconds.
    """
    now_col = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    base = decoded.filter(F.col("ok")).withColumns({
        "transaction_id": F.coalesce("transaction_id", F.lit("unknown")),
        "merchant_id": F.coalesce("merchant_id", F.lit("")),
        "channel": F.coalesce("channel", F.lit("")),
        "amount_usd": F.coalesce("amount_usd", F.lit(0.0)),
    })
    scored = score_columns(attach_merchant_risk(base, merchants, rules), rules=rules)
    return scored.withColumns({
        "fraud_score": F.col("score"),
        "scored_at": F.date_format(now_col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
        "expires_at": F.unix_seconds(now_col) + F.lit(ttl_days * 86400),
    }).drop("score", "known_merchant", "risk_tier", "historical_fraud_rate")


DECISION_COLUMNS = ("transaction_id", "fraud_score", "decision", "merchant_id", "amount_usd",
                    "channel", "scored_at", "expires_at")


def severity(decision: Column) -> Column:
    """0 for words that are no decision, then approved, held, declined."""
    return F.when(decision == "declined", 3).when(decision == "held", 2).when(decision == "approved", 1).otherwise(0)


def live_decisions(log: DataFrame, now) -> DataFrame:
    """Current decision per transaction from the decision write log.

    Last write wins: latest ``scored_at``; ties go to the higher score, then the stronger
    decision. Rows whose ``expires_at`` has passed vanish. The per-key ``max(struct)`` is a
    combinable aggregate, so a hot id ('unknown') is reduced map-side.
    """
    now_s = F.unix_seconds(F.lit(now).cast("timestamp"))
    rank = severity(F.col("decision"))
    rest = [c for c in DECISION_COLUMNS if c != "transaction_id"]
    order = F.struct(parse_event_time("scored_at").alias("_t"), F.col("fraud_score").alias("_s"),
                     rank.alias("_d"), *[F.col(c) for c in rest])
    latest = log.groupBy("transaction_id").agg(F.max(order).alias("_r"))
    out = latest.select("transaction_id", *[F.col(f"_r.{c}").alias(c) for c in rest])
    return out.filter(F.col("expires_at") > now_s)


def decision_trail(log: DataFrame) -> DataFrame:
    """Every decision ever stored for a transaction, in order, with the one it replaced.

    Exact repeats count once. Steps are numbered within each day and moved on by the steps of earlier
    days, so that an id which many records share ('unknown') spreads over its days.
    """
    order = ("scored_at", "fraud_score", "severity", "decision")
    rows = log.select(*DECISION_COLUMNS).distinct().select(
        "transaction_id", parse_event_time("scored_at").alias("scored_at"), "fraud_score",
        severity(F.col("decision")).alias("severity"), "decision").withColumn("day", F.to_date("scored_at"))
    by_day = Window.partitionBy("transaction_id").orderBy("day")
    days = rows.groupBy("transaction_id", "day").agg(
        F.count("*").alias("steps"), F.min("scored_at").alias("first_at"), F.max(F.struct(*order)).alias("last")).select(
        F.col("transaction_id").alias("id"), F.col("day").alias("on"), F.lag("last.decision").over(by_day).alias("decision_before"),
        F.lead("first_at").over(by_day).alias("next_at"),
        F.coalesce(F.sum("steps").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("steps_before"))
    within = Window.partitionBy("transaction_id", "day").orderBy(*order)
    numbered = rows.withColumns({"at": F.row_number().over(within), "previous": F.lag("decision").over(within),
                                 "next": F.lead("scored_at").over(within)})
    same_day = F.col("transaction_id").eqNullSafe(F.col("id")) & F.col("day").eqNullSafe(F.col("on"))
    previous = F.when(F.col("at") == 1, F.col("decision_before")).otherwise(F.col("previous"))
    return numbered.join(days, same_day).select(
        "transaction_id", (F.col("at") + F.col("steps_before")).cast("int").alias("step"), "scored_at", "fraud_score", "decision",
        previous.alias("previous_decision"), F.coalesce(F.col("decision") != previous, F.lit(False)).alias("changed"),
        F.coalesce("next", "next_at").alias("replaced_at"))


def scoring_drift(log: DataFrame, merchants: DataFrame, rules: ScoringRules = SCORING) -> DataFrame:
    """Per day, how the decisions that the live scorer stored differ from a batch rescore of the same inputs.

    Exact repeats count once. A stored word that is no decision is neither stricter nor looser.
    """
    stored = log.select(*DECISION_COLUMNS).distinct().select(
        F.to_date(parse_event_time("scored_at")).alias("scored_date"), "merchant_id", "channel", "amount_usd",
        F.col("fraud_score").alias("stored_score"), severity(F.col("decision")).alias("stored_severity"))
    rescored = score_columns(attach_merchant_risk(stored, merchants, rules), rules=rules)
    known, now, then = F.col("stored_severity") > 0, severity(F.col("decision")), F.col("stored_severity")
    gap = F.abs(F.col("score") - F.col("stored_score"))
    return rescored.groupBy("scored_date").agg(
        F.count("*").alias("decisions"), F.count_if(known & (now > then)).alias("stricter"), F.count_if(known & (now < then)).alias("looser"),
        F.avg(gap).alias("mean_score_gap"), F.max(gap).alias("max_score_gap"))


def fraud_alerts(scored: DataFrame, threshold: float = SCORING.hold_at) -> DataFrame:
    """Alert rows for scores at or above the review threshold, shaped for the alert fact."""
    return scored.filter(F.col("score") >= F.lit(threshold)).select(
        alert_id(F.col("transaction_id")).alias("alert_id"),
        "transaction_id",
        F.col("transaction_ts").alias("alert_ts"),
        F.col("score").alias("fraud_score"),
        F.lit(threshold).alias("alert_threshold"),
        F.lit(None).cast("string").alias("analyst_action"),
        F.lit(None).cast("timestamp").alias("review_ts"),
        F.lit(None).cast("string").alias("resolution"))


def alert_id(transaction_id: Column) -> Column:
    """Deterministic alert id of a transaction (SHA-256 of the id)."""
    return F.concat(F.lit("alert-"), F.sha2(transaction_id, 256))


def conform_schema(decoded: DataFrame, declared: dict | None = None) -> DataFrame:
    """Check readable payloads against the declared event schema.

    ``unknown_fields``: keys outside the declaration (sorted, exact case). ``type_error``: some
    declared field holds a non-null value that does not convert to its type (numbers written
    as JSON text convert; "12,50" does not; objects and arrays are not scalars).
    """
    declared = declared or schemas.EVENT_PAYLOAD_TYPES
    rows = with_payload(decoded.select("batch_id", "sequence_number", "partition_key", "data",
                                       "arrival_ts")).filter(F.col("_obj").isNotNull())
    keys = F.map_keys("_obj")
    names = F.array(*[F.lit(n) for n in declared])
    unknown = F.array_sort(F.array_except(keys, names))
    type_error = ~converts(F.col("_obj"), declared)
    return rows.select("batch_id", "sequence_number", unknown.alias("unknown_fields"),
                       type_error.alias("type_error"), "partition_key", "data", "arrival_ts")
