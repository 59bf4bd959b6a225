"""Delivered JSON. The messages are made up for the tests, the broken ones too."""

import pytest
from pyspark.sql import functions as F

from payrisk import schemas
from payrisk.operators import scoring
from payrisk.plans import silver_jobs

READABLE = {
    '{"transaction_id": "a", "amount_usd": "64.72", "is_fraudulent": true, "processing_latency_ms": 12}': ("a", 64.72, True, 12),
    ' {"transaction_id": " b\\n ", "amount_usd": 1e2, "extra": {"x": [1]}, "processing_latency_ms": "7"} ': (" b\n ", 100.0, None, 7),
    '{"amount_usd": null}': (None, None, None, None),
    "{}": (None, None, None, None),
}
BROKEN = ["", " ", "null", "[]", "{", '{"a": 1} {"b": 2}', '{"amount_usd": "64.72d"}', '{"amount_usd": "0x1p3"}', '{"amount_usd": "12,50"}',
          '{"processing_latency_ms": 1.5}', '{"processing_latency_ms": 3000000000}', '{"is_fraudulent": "maybe"}',
          '{"merchant_id": {"id": 1}}', '{"amount_usd": [1]}']


def test_every_record_is_typed_or_keeps_its_text(spark, tmp_path):
    texts = spark.createDataFrame([(t,) for t in [*READABLE, *BROKEN, BROKEN[5]]], "text string")
    rows = silver_jobs.ingest_delivered_records(texts, str(tmp_path)).collect()
    assert sorted(r["corrupt_text"] for r in rows if r["corrupt_text"] is not None) == sorted([*BROKEN, BROKEN[5]])
    assert all(r[name] is None for r in rows if r["corrupt_text"] is not None for name, _ in schemas.BRONZE_FIELDS)
    got = [(r["transaction_id"], r["amount_usd"], r["is_fraudulent"], r["processing_latency_ms"]) for r in rows if r["corrupt_text"] is None]
    assert sorted(got, key=str) == sorted(READABLE.values(), key=str)
    bronze = spark.read.parquet(str(tmp_path / "bronze"))
    assert bronze.schema == schemas.BRONZE and bronze.count() == len(READABLE)
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == len(BROKEN) + 1


def test_silver_from_json_lines_keeps_unreadable_text(spark, tmp_path):
    line = '{"transaction_id": "%s", "transaction_ts": "2024-06-01T10:00:00Z", "merchant_id": "M", "card_token": "c", "amount_usd": "%s"}'
    (tmp_path / "card_txns.parquet").write_text("\n".join([line % ("a", "64.72"), line % ("b", "64.72d"), '{"cut off']))
    silver = silver_jobs.bronze_to_silver(spark, str(tmp_path), str(tmp_path / "out"), bronze_format="json")
    assert [(r["transaction_id"], r["amount_usd"]) for r in silver.collect()] == [("a", 64.72)]
    unreadable = spark.read.parquet(str(tmp_path / "out/unreadable")).collect()
    assert sorted(r[0] for r in unreadable) == sorted([line % ("b", "64.72d"), '{"cut off'])


@pytest.mark.parametrize("amount, wrong", [('"64.72"', False), ("64.72", False), ("null", False), ('"64.72d"', True), ('"0x1p3"', True), ('"12,50"', True)])
def test_conform_schema_is_strict_about_numbers(spark, amount, wrong):
    data = spark.range(1).select(F.lit(1).alias("batch_id"), F.lit("1").alias("sequence_number"), F.lit("M").alias("partition_key"),
                                 F.base64(F.lit('{"amount_usd": %s, "note": 1}' % amount).cast("binary")).alias("data"),
                                 F.current_timestamp().alias("arrival_ts"))
    row = scoring.conform_schema(data).first()
    assert (row["type_error"], row["unknown_fields"]) == (wrong, ["note"])
