"""Declared schemas of the lake and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, B, I, L = T.StringType(), T.DoubleType(), T.BooleanType(), T.IntegerType(), T.LongType()
TS, DT = T.TimestampType(), T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw payment message as delivered by the stream (the 13 bronze columns).
BRONZE_FIELDS = (
    ("transaction_id", S), ("transaction_ts", S), ("merchant_id", S), ("card_token", S),
    ("amount_usd", D), ("currency_code", S), ("transaction_type", S), ("channel", S),
    ("country_code", S), ("fraud_score", D), ("fraud_decision", S), ("is_fraudulent", B),
    ("processing_latency_ms", I),
)
BRONZE = _struct(*BRONZE_FIELDS)
# Bronze as landed in the lake: the message plus its arrival time.
LANDED_BRONZE = _struct(("landed_at", TS), *BRONZE_FIELDS)
REQUIRED_FIELDS = ("transaction_id", "transaction_ts", "merchant_id", "card_token", "amount_usd")

SILVER = _struct(
    ("transaction_id", S), ("transaction_ts", TS), ("merchant_id", S), ("card_token", S),
    ("amount_usd", D), ("currency_code", S), ("transaction_type", S), ("channel", S),
    ("country_code", S), ("fraud_score", D), ("fraud_decision", S), ("is_fraudulent", B),
    ("processing_latency_ms", I), ("transaction_date", DT), ("ingestion_ts", TS),
)
SILVER_COLUMNS = tuple(f.name for f in SILVER.fields)

MERCHANTS = _struct(
    ("merchant_id", S), ("merchant_name", S), ("category_code", S), ("category_name", S),
    ("country", S), ("base_fraud_rate", D), ("risk_tier", S), ("historical_fraud_rate", D),
    ("onboarding_date", DT), ("city", S),
)

MERCHANT_UPDATES = _struct(
    ("update_id", L), ("merchant_id", S), ("effective_date", DT), ("merchant_name", S),
    ("category_code", S), ("category_name", S), ("risk_tier", S), ("country_code", S),
    ("city", S), ("received_at", TS),
)

CARD_BINS = _struct(("bin_prefix", S), ("issuer_name", S), ("card_brand", S), ("card_type", S),
                    ("issuing_country", S))

CHARGEBACKS = _struct(
    ("chargeback_id", S), ("transaction_id", S), ("chargeback_date", DT), ("reason_code", S),
    ("amount_usd", D), ("status", S), ("resolution_date", DT), ("days_to_file", I),
    ("received_at", TS),
)

STREAM_RECORD = _struct(("data", S), ("partition_key", S), ("sequence_number", S), ("arrival_ts", TS))
STREAM_BATCHES = T.StructType([
    T.StructField("batch_id", L), T.StructField("shard_id", S), T.StructField("received_at", TS),
    T.StructField("records", T.ArrayType(_struct(("kinesis", STREAM_RECORD)))),
])

DECISION_LOG = _struct(
    ("transaction_id", S), ("fraud_score", D), ("decision", S), ("merchant_id", S),
    ("amount_usd", D), ("channel", S), ("scored_at", S), ("expires_at", L),
)

SCORER_CALLS = _struct(
    ("call_id", L), ("shard_id", S), ("arrived_at", TS), ("started_at", TS),
    ("finished_at", TS), ("outcome", S), ("dead_lettered", B),
)

ACCESS_GRANTS = _struct(("user_name", S), ("role", S), ("country_code", S))

CHECK_RESULT = _struct(("name", S), ("passed", B), ("severity", S), ("details", S),
                       ("actual_value", D), ("threshold", D))

# Declared payload of a stream message: the 13 bronze fields plus the producer's ingestion time.
EVENT_PAYLOAD_FIELDS = tuple(name for name, _ in BRONZE_FIELDS) + ("ingestion_ts",)
EVENT_PAYLOAD_TYPES = dict(BRONZE_FIELDS, ingestion_ts=TS)

# Typed staging shape of the transaction fact (no chargeback flag yet).
STAGING = _struct(
    ("transaction_id", S), ("transaction_ts", TS), ("transaction_date", DT), ("merchant_id", S),
    ("card_token", S), ("amount_usd", T.DecimalType(12, 2)), ("currency_code", S),
    ("transaction_type", S), ("channel", S), ("country_code", S),
    ("fraud_score", T.DecimalType(5, 4)), ("fraud_decision", S), ("is_fraudulent", B),
    ("processing_latency_ms", I), ("ingestion_ts", TS),
)
# Transaction fact column order: the staged columns with the chargeback flag after the label.
FACT_COLUMNS = ("transaction_id", "transaction_ts", "transaction_date", "merchant_id", "card_token",
                "amount_usd", "currency_code", "transaction_type", "channel", "country_code",
                "fraud_score", "fraud_decision", "is_fraudulent", "chargeback_flag",
                "processing_latency_ms", "ingestion_ts")
FACTS = T.StructType([STAGING[name] if name in STAGING.fieldNames() else T.StructField(name, B) for name in FACT_COLUMNS])

CHARGEBACK_FACTS = _struct(
    ("chargeback_id", S), ("transaction_id", S), ("chargeback_date", DT), ("reason_code", S),
    ("amount_usd", T.DecimalType(12, 2)), ("status", S), ("resolution_date", DT), ("days_to_file", I), ("ingestion_ts", TS),
)
ALERT_FACTS = _struct(
    ("alert_id", S), ("transaction_id", S), ("alert_ts", TS), ("fraud_score", T.DecimalType(5, 4)),
    ("alert_threshold", T.DecimalType(5, 4)), ("analyst_action", S), ("review_ts", TS), ("resolution", S), ("ingestion_ts", TS),
)

# Known table names in a lake folder and their declared schemas.
TABLES = {
    "card_txns": LANDED_BRONZE,
    "merchants": MERCHANTS,
    "merchant_updates": MERCHANT_UPDATES,
    "card_bins": CARD_BINS,
    "chargebacks": CHARGEBACKS,
    "stream_batches": STREAM_BATCHES,
    "decision_log": DECISION_LOG,
    "scorer_calls": SCORER_CALLS,
    "access_grants": ACCESS_GRANTS,
}
