"""Turning tables into stream messages and lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def iso_text(col: Column) -> Column:
    """ISO-8601 text of a timestamp (fraction only when non-zero), as producers send it."""
    whole = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.when(col.isNull(), F.lit(None)).when(F.date_format(col, "SSSSSS") == "000000", whole) \
        .otherwise(frac)


def encode_events(df: DataFrame, key: str = "merchant_id", order_by: tuple = ("transaction_ts", "transaction_id")
                  ) -> DataFrame:
    """One JSON message per row keyed by merchant (``unknown`` when null); every column is a
    payload key, nulls included, timestamps and dates as ISO text. ``_order`` carries the
    source order used to keep each key's messages in sequence."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = iso_text(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        fields.append(c.alias(f.name))
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(
        "transaction_id", F.coalesce(F.col(key), F.lit("unknown")).alias("partition_key"),
        payload.alias("payload"), F.struct(*[F.col(c) for c in order_by]).alias("_order"))


def publish_ordered(messages: DataFrame, path: str) -> None:
    """Write messages in order of key and source order, file after file.

    A key's messages keep their order, the way a keyed stream keeps it, and a busy key spans as many
    neighbouring files as it fills. Read the files by name to replay them.
    """
    (messages.repartitionByRange("partition_key", "_order").sortWithinPartitions("partition_key", "_order")
     .write.mode("overwrite").parquet(path))


def merchant_lookup(merchants: DataFrame, decimals: int = 6) -> DataFrame:
    """The scorer's merchant profile table: one row per merchant, rates rounded half up to
    ``decimals`` places, nulls kept as absent."""
    return merchants.withColumns({
        "base_fraud_rate": F.round("base_fraud_rate", decimals),
        "historical_fraud_rate": F.round("historical_fraud_rate", decimals),
    })
