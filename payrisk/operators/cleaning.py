"""Bronze -> silver cleaning: deduplicate, validate, type and tidy raw transactions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk import schemas
from payrisk.functions import normalise_channel, parse_event_time

BRONZE_OUTPUT = tuple(name for name, _ in schemas.BRONZE_FIELDS) + ("landed_at",)


def _now(now) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


PARSED_TS = "_parsed_ts"


MISSING = "_missing"


def _bit(name: str) -> int:
    return 1 << (len(BRONZE_OUTPUT) - 1 - BRONZE_OUTPUT.index(name))


def _ordered_row(key: str, columns: tuple) -> Column:
    """The order keys of a copy, then its values: the least of these structs is the copy to keep."""
    missing = F.lit(0)
    for c in BRONZE_OUTPUT:
        missing = missing + F.when(F.col(c).isNull(), _bit(c)).otherwise(0)
    rest = [c for c in BRONZE_OUTPUT if c in columns and c not in (key, "landed_at", "amount_usd")]
    return F.struct(F.col(PARSED_TS).isNull().alias("_unparsed"), PARSED_TS, "landed_at", F.col("amount_usd").isNull().alias("_no_amount"),
                    "amount_usd", missing.alias(MISSING), *rest)


def deduplicate(bronze: DataFrame, key: str = "transaction_id", keep_parsed: bool = False, columns: tuple = BRONZE_OUTPUT) -> DataFrame:
    """One row per ``key``: the copy with the earliest parsed event time (unparseable last),
    then the earliest ``landed_at``, then the lowest amount (nulls last), then the most complete one.

    Written as ``min(struct(order keys, row))`` per key rather than a ranking window: the
    aggregate combines map-side, so a hot key (e.g. all null ids, or a replayed batch) is
    reduced before the shuffle instead of landing whole in one task. Only ``columns`` travel with the
    order keys; which columns of the copy are null fits one number. With ``keep_parsed`` that number
    and the parsed event time are returned as ``_missing`` and ``_parsed_ts`` for the next steps.
    """
    parsed = bronze.withColumn(PARSED_TS, parse_event_time("transaction_ts"))
    kept = parsed.groupBy(key).agg(F.min(_ordered_row(key, columns)).alias("_r"))
    wanted = [c for c in BRONZE_OUTPUT if c in columns]
    return kept.select(*[F.col(key) if c == key else F.col(f"_r.{c}").alias(c)
                         for c in [*wanted, *([PARSED_TS, MISSING] if keep_parsed else [])]])


def required_present(fields: tuple = schemas.REQUIRED_FIELDS) -> Column:
    """True when every required field is non-null (empty strings and NaN are present)."""
    cond = F.lit(True)
    for name in fields:
        cond = cond & F.col(name).isNotNull()
    return cond


def split_required(bronze: DataFrame, fields: tuple = schemas.REQUIRED_FIELDS) -> DataFrame:
    """Every row unchanged plus ``is_valid``; rows with ``is_valid`` false form the quarantine."""
    return bronze.select(*BRONZE_OUTPUT).withColumn("is_valid", required_present(fields))


def silver_valid() -> Column:
    """Validation of deduplicated rows: required fields present and event time parseable."""
    required = sum(_bit(f) for f in schemas.REQUIRED_FIELDS if f != "transaction_ts")
    # The id is named too, so that rows without one needn't be read where only valid ones are wanted.
    return F.col("transaction_id").isNotNull() & (F.col(MISSING).bitwiseAND(F.lit(required)) == 0) & F.col(PARSED_TS).isNotNull()


def cast_and_clean(df: DataFrame, now=None, keep_landed_at: bool = True) -> DataFrame:
    """Type and tidy raw rows: parse time, derive the UTC date, normalise channel and
    currency, floor negative amounts at 0 (NaN and null stay), default latency to 0.
    A ``_parsed_ts`` column, when present, is used instead of parsing again. Columns that the rows
    lack are lacking in the result."""
    ts = F.col(PARSED_TS) if PARSED_TS in df.columns else parse_event_time("transaction_ts")
    amount = F.col("amount_usd")
    tidy = {
        "channel": normalise_channel("channel"),
        "currency_code": F.coalesce(F.col("currency_code"), F.lit("USD")),
        "amount_usd": F.when(amount < 0, F.lit(0.0)).otherwise(amount),
        "processing_latency_ms": F.coalesce(F.col("processing_latency_ms"), F.lit(0)),
    }
    out = df.withColumns({"transaction_ts": ts} | {name: column for name, column in tidy.items() if name in df.columns})
    out = out.withColumns({"transaction_date": F.to_date("transaction_ts"), "ingestion_ts": _now(now)})
    cols = [c for c in schemas.SILVER_COLUMNS if c in out.columns]
    if keep_landed_at:
        cols.insert(cols.index("transaction_date"), "landed_at")
    return out.select(*cols)


@dataclass
class SilverBuild:
    """The frames of one bronze -> silver run (all lazy)."""

    deduplicated: DataFrame   # bronze columns + landed_at + _parsed_ts + _missing + _valid
    silver: DataFrame
    quarantine: DataFrame     # deduplicated rows that failed validation, unmodified


def build_silver(bronze: DataFrame, now=None, validate_first: bool = False, columns: tuple = BRONZE_OUTPUT) -> SilverBuild:
    """Deduplicate -> validate -> clean.

    With ``validate_first`` invalid copies are dropped before deduplication so a bad copy can
    never displace a good one; the default keeps the documented order.
    """
    src = bronze.select(*BRONZE_OUTPUT)
    if validate_first:
        src = src.filter(silver_valid_inline())
    dedup = deduplicate(src, keep_parsed=True, columns=columns).withColumn("_valid", silver_valid())
    return SilverBuild(dedup, silver_from_deduplicated(dedup, now), quarantine_from_deduplicated(dedup))


def silver_from_deduplicated(dedup: DataFrame, now=None) -> DataFrame:
    return cast_and_clean(dedup.filter(F.col("_valid")).drop("_valid"), now=now, keep_landed_at=False)


def quarantine_from_deduplicated(dedup: DataFrame) -> DataFrame:
    return dedup.filter(~F.col("_valid")).select(*[c for c in BRONZE_OUTPUT if c in dedup.columns])


def silver_valid_inline() -> Column:
    fields = tuple(f for f in schemas.REQUIRED_FIELDS if f != "transaction_ts")
    return required_present(fields) & parse_event_time("transaction_ts").isNotNull()


def bronze_to_silver(bronze: DataFrame, now=None, columns: tuple = BRONZE_OUTPUT) -> DataFrame:
    """Silver transactions: one cleaned row per surviving transaction id.

    Name the ``columns`` needed where those are few: others aren't moved. The id and times are
    always there.
    """
    return build_silver(bronze, now=now, columns=("transaction_id", *columns)).silver


def silver_at_first_run(bronze: DataFrame, run_hour: int = 2, now=None, columns: tuple = BRONZE_OUTPUT) -> DataFrame:
    """Each day's silver as the first run for that day saw it, at ``run_hour`` (UTC) of the next day.

    A run sees only what had landed, so copies of a transaction compete only with copies that had landed too.
    The best copy has the earliest event time. So a transaction belongs to a day's run if a copy of that day had
    landed and none of an earlier day: each transaction is first reduced to a row for each day it names.
    """
    day = F.to_date(PARSED_TS)
    run_at = lambda date: F.date_add(date, 1).cast("timestamp") + F.make_dt_interval(hours=F.lit(run_hour))
    parsed = bronze.withColumn(PARSED_TS, parse_event_time("transaction_ts")).filter(
        F.col("transaction_id").isNotNull() & F.col(PARSED_TS).isNotNull())
    seen = F.when(F.col("landed_at") < run_at(day), _ordered_row("transaction_id", columns))
    days = parsed.groupBy("transaction_id", day.alias("_day")).agg(F.min("landed_at").alias("_landed"), F.min(seen).alias("_r"))
    earlier = Window.partitionBy("transaction_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    first = days.withColumn("_earlier", F.min("_landed").over(earlier)).filter(
        F.col("_r").isNotNull() & (F.col("_earlier").isNull() | (F.col("_earlier") >= run_at(F.col("_day")))))
    kept = [c for c in BRONZE_OUTPUT if c in columns and c != "transaction_id"]
    copies = first.select("transaction_id", *[F.col(f"_r.{c}").alias(c) for c in [*kept, PARSED_TS, MISSING]])
    return silver_from_deduplicated(copies.withColumn("_valid", silver_valid()), now)


def stage_counts(bronze: DataFrame) -> DataFrame:
    """Bronze, deduplicated, valid, quarantined and silver row counts in one pass.

    The per-key aggregate that deduplicates also counts the copies, so one shuffle yields
    every stage count.
    """
    parsed = bronze.withColumn(PARSED_TS, parse_event_time("transaction_ts"))
    per_key = parsed.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("copies"), F.min(_ordered_row("transaction_id", ())).alias("_r"))
    valid = F.col("_valid")
    per_key = per_key.select("transaction_id", "copies", f"_r.{PARSED_TS}", f"_r.{MISSING}").withColumn("_valid", silver_valid())
    counts = per_key.agg(
        F.sum("copies").cast("bigint").alias("bronze_rows"),
        F.count(F.lit(1)).alias("deduplicated_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(~valid).alias("quarantined_rows"),
    )
    return counts.withColumn("silver_rows", F.col("valid_rows")).select(
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
        "deduplicated_rows", "valid_rows", "quarantined_rows", "silver_rows")
