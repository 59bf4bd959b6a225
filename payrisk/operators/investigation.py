"""What analysts ask about confirmed fraud: how soon it was noticed, what it shares, and what marks it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import safe_ratio
from payrisk.operators.components import connected_components
from payrisk.operators.features import card_bin
from payrisk.rules import SCORING

HOUR = 3600
#: Seconds that may lie between two frauds of one case: those of the same card, and those at the same merchant.
CASE_GAPS = (("card_token", 30 * 24 * HOUR), ("merchant_id", HOUR))
TRAITS = ("channel", "transaction_type", "country_code", "merchant_tier", "card_type", "amount_band")


# ---- time to detect ----------------------------------------------------------------------

def detections(facts: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """``transaction_date, caught_by, seconds`` for each fraud.

    Scoring caught what it held or declined, within its own latency. Other fraud comes to light with its
    first chargeback, at once if that came before the payment; the rest is undetected (null).
    """
    revealed = chargebacks.groupBy("transaction_id").agg(F.min("received_at").alias("revealed_at"))
    frauds = facts.filter("is_fraudulent").join(revealed, "transaction_id", "left")
    live = F.coalesce(F.col("fraud_decision").isin("held", "declined"), F.lit(False))
    filed = F.col("revealed_at").isNotNull()
    waited = F.greatest(F.unix_micros("revealed_at") - F.unix_micros("transaction_ts"), F.lit(0)) / 1e6
    return frauds.select(
        "transaction_date", F.when(live, "scoring").when(filed, "chargeback").alias("caught_by"),
        F.when(live, F.col("processing_latency_ms") / 1000).when(filed, waited).alias("seconds"))


def daily_median(rows: DataFrame, day: str, value: str) -> DataFrame:
    """``day, median`` of each day's values that aren't null.

    Values are counted in bands of similar size first. Only the band or two that hold the middle are then
    ranked, so no task sorts a whole day.
    """
    band = F.floor(F.log1p(F.greatest(F.col(value), F.lit(0.0)) * 1000) * 8)
    banded = rows.filter(F.col(value).isNotNull()).select(day, F.col(value).alias("value"), band.alias("band"))
    in_day = Window.partitionBy(day)
    upto = in_day.orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    bands = banded.groupBy(day, "band").agg(F.count("*").alias("n")).select(
        day, "band", (F.sum("n").over(upto) - F.col("n")).alias("before"), "n", F.sum("n").over(in_day).alias("total"))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = bands.filter((F.col("before") < high) & (F.col("before") + F.col("n") >= low))
    rank = F.row_number().over(Window.partitionBy(day, "band").orderBy("value")) + F.col("before")
    return banded.join(middle, [day, "band"]).withColumn("rank", rank).filter(F.col("rank").isin(low, high)).groupBy(day).agg(
        F.avg("value").alias("median"))


def time_to_detect(detected: DataFrame) -> DataFrame:
    """Per day with fraud: what caught it, and the mean and median seconds until then."""
    daily = detected.groupBy("transaction_date").agg(
        F.count("*").alias("fraud_count"), F.count_if(F.col("caught_by") == "scoring").alias("caught_live"),
        F.count_if(F.col("caught_by") == "chargeback").alias("caught_by_chargeback"),
        F.count_if(F.col("caught_by").isNull()).alias("undetected"), F.avg("seconds").alias("mean_seconds"))
    return daily.join(daily_median(detected, "transaction_date", "seconds").withColumnRenamed("median", "median_seconds"),
                      "transaction_date", "left")


# ---- cases -------------------------------------------------------------------------------

def _links(frauds: DataFrame, key: str, gap: int) -> DataFrame:
    """Links ``a, b`` that connect the frauds of each ``key`` that are at most ``gap`` seconds apart.

    Time is cut into blocks as long as the gap. All frauds in a block belong together, and so do
    neighbouring blocks if the last fraud of one and the first of the next are near enough. That takes a link
    for each fraud and block, however many frauds share the key.
    """
    at = F.unix_micros("transaction_ts")
    rows = frauds.select("transaction_id", key, at.alias("at"), F.floor(at / (gap * 1_000_000)).alias("block"))
    blocks = rows.groupBy(key, "block").agg(F.min("transaction_id").alias("first_id"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    by_time = Window.partitionBy(key).orderBy("block")
    follows = F.col("first_at") - F.lag("last_at").over(by_time) <= gap * 1_000_000
    chained = blocks.select(F.col("first_id").alias("a"), F.when(follows, F.lag("first_id").over(by_time)).alias("b")).filter("b is not null")
    return rows.join(blocks, [key, "block"]).select(F.col("transaction_id").alias("a"), F.col("first_id").alias("b")).union(chained)


def case_members(frauds: DataFrame, gaps: tuple = CASE_GAPS) -> DataFrame:
    """Every fraud with ``case_id``, the lowest transaction id that its links reach.

    Frauds are linked that share a card or a merchant within the ``gaps``. Those without card or merchant
    are left out.
    """
    known = frauds.filter(" and ".join(f"{key} != ''" for key, _ in gaps))
    links = reduce(DataFrame.union, [_links(known, key, gap) for key, gap in gaps])
    linked = connected_components(links).select(F.col("node").alias("transaction_id"), "component")
    return known.join(linked, "transaction_id", "left").withColumn("case_id", F.coalesce("component", "transaction_id")).drop("component")


def suspicious_activity_cases(members: DataFrame) -> DataFrame:
    """The size, amount and time span of each case."""
    return members.groupBy("case_id").agg(
        F.count("*").alias("transactions"), F.count_distinct("card_token").alias("cards"), F.count_distinct("merchant_id").alias("merchants"),
        F.sum("amount_usd").cast("double").alias("amount_usd"), F.min("transaction_ts").alias("first_ts"), F.max("transaction_ts").alias("last_ts"))


# ---- patterns ----------------------------------------------------------------------------

def amount_band(amount: Column, cuts: tuple = tuple(sorted(above for above, _ in SCORING.amount_bands))) -> Column:
    """The band between two cut-offs of the rule score that an amount lies in, upper limit included."""
    band = F.lit(f"{cuts[-1]:.0f}+")
    for low, high in reversed(list(zip((0, *cuts), cuts, strict=False))):
        band = F.when(amount <= high, f"{low:.0f}-{high:.0f}").otherwise(band)
    return band


def fraud_patterns(silver: DataFrame, merchants: DataFrame, bins: DataFrame, least: int = 100) -> DataFrame:
    """Combinations of payment traits with more fraud than any part of the combination has.

    A pattern sets some traits and leaves the others open (null). It is kept if it covers at least ``least``
    labelled transactions and its fraud rate is above that of every pattern with fewer of its traits set.

    Transactions are first counted by their traits; everything after that is as large as the choice of traits.
    The highest rate among the parts of a pattern is found trait by trait: opening one trait leads to a pattern
    that already knows the highest rate that opening earlier traits leads to.
    """
    tiers = merchants.select("merchant_id", F.col("risk_tier").alias("merchant_tier"))
    types = bins.select("bin_prefix", "card_type")
    traits = silver.filter("is_fraudulent is not null").join(tiers, "merchant_id", "left").withColumns(
        {"bin_prefix": card_bin(F.col("card_token")), "amount_band": amount_band(F.col("amount_usd"))}).join(types, "bin_prefix", "left")
    cells = traits.groupBy(*[F.coalesce(t, F.lit("missing")).alias(t) for t in TRAITS]).agg(
        F.count("*").alias("n"), F.count_if("is_fraudulent").alias("frauds"))
    patterns = cells.cube(*TRAITS).agg(F.sum("n").alias("transactions"), F.sum("frauds").alias("fraud_count")).filter(F.col("transactions") >= least)
    rated = patterns.withColumn("fraud_rate", safe_ratio(F.col("fraud_count"), F.col("transactions"))).withColumns(
        {"highest": F.col("fraud_rate"), "highest_part": F.lit(None).cast("double")})
    for trait in TRAITS:
        siblings = Window.partitionBy(*[t for t in TRAITS if t != trait])
        opened = F.when(F.col(trait).isNotNull(), F.max(F.when(F.col(trait).isNull(), F.col("highest"))).over(siblings))
        rated = rated.withColumn("opened", opened).withColumns(
            {"highest": F.greatest("highest", "opened"), "highest_part": F.greatest("highest_part", "opened")})
    return rated.filter(F.col("fraud_rate") > F.col("highest_part")).select(*TRAITS, "transactions", "fraud_count", "fraud_rate")
