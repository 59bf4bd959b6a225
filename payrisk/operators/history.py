"""What was known of merchants, cards and chargebacks at a given time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import risk_tier_for_rate, safe_ratio
from payrisk.operators.features import as_of_join, velocity_features
from payrisk.rules import GOLD, WAREHOUSE

EXPOSURE_DAYS = 30


def with_charge_back_date(silver: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Silver with ``charged_back_on``: the date of the earliest chargeback, but not before the transaction's
    own; null without any."""
    filed = chargebacks.groupBy("transaction_id").agg(F.min("chargeback_date").alias("filed"), F.lit(True).alias("charged_back"))
    return silver.join(filed, "transaction_id", "left").withColumn(
        "charged_back_on", F.when(F.col("charged_back"), F.greatest("filed", "transaction_date"))).drop("filed", "charged_back")


def merchant_risk_history(silver: DataFrame, chargebacks: DataFrame, rules=GOLD) -> DataFrame:
    """``merchant_id, valid_from, valid_to`` with the merchant's totals, chargeback rate and tier before
    ``valid_from``.

    A transaction counts as charged back from its earliest chargeback on, but not before its own date.
    There is a row from the day after each date on which a total changes, so any date lies in one row at
    most and sees earlier days only. Daily counts come first: the running totals read a row for each
    merchant and active day.
    """
    return risk_history_of(with_charge_back_date(silver, chargebacks), rules)


def risk_history_of(rows: DataFrame, rules=GOLD) -> DataFrame:
    """The merchant risk history of transactions that have ``charged_back_on``."""
    event = lambda date, made: F.struct(F.col(date).alias("date"), F.lit(made).alias("made"), F.lit(1 - made).alias("charged_back"))
    events = rows.select("merchant_id", F.inline(F.array(event("transaction_date", 1), event("charged_back_on", 0)))).filter("date is not null")
    daily = events.groupBy("merchant_id", "date").agg(F.sum("made").alias("made"), F.sum("charged_back").alias("charged_back"))
    by_date = Window.partitionBy("merchant_id").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    rate = safe_ratio(F.col("charged_back_transactions"), F.col("total_transactions"))
    return daily.select(
        "merchant_id", F.date_add("date", 1).alias("valid_from"),
        F.coalesce(F.date_add(F.lead("date").over(by_date), 1), F.lit(WAREHOUSE.open_end).cast("date")).alias("valid_to"),
        F.sum("made").over(so_far).alias("total_transactions"), F.sum("charged_back").over(so_far).alias("charged_back_transactions"),
    ).withColumn("chargeback_rate", rate).withColumn("risk_tier", risk_tier_for_rate(F.col("chargeback_rate"), rules))


def merchant_risk_with_history(silver: DataFrame, chargebacks: DataFrame, profiles: DataFrame) -> DataFrame:
    """The history of each merchant next to its present fraud rate and tier."""
    present = profiles.select("merchant_id", F.col("fraud_rate").alias("current_fraud_rate"), F.col("computed_risk_tier").alias("current_risk_tier"))
    return merchant_risk_history(silver, chargebacks).join(present, "merchant_id")


def transaction_features(silver: DataFrame, merchant_versions: DataFrame, chargebacks: DataFrame,
                         store: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """One row for each transaction: what was known of its card and merchant when it was made, and its label.

    Later transactions, chargebacks and merchant updates change the label only, so a model trained on these
    rows sees what it will see when it scores.

    The transactions are read several times; ``store`` may write them and return what it wrote. What is known
    of a merchant is found for each day on which it trades and then joined to that day's transactions.
    """
    rows = store(with_charge_back_date(silver, chargebacks).select(
        "transaction_id", "card_token", "transaction_ts", "transaction_date", "merchant_id", "charged_back_on",
        F.when(F.col("charged_back_on").isNotNull(), True).otherwise(F.col("is_fraudulent")).alias("label")))
    # Each day of trade ends one row of the history and begins the next: the one before holds on that day.
    before = lambda name: F.lag(name).over(Window.partitionBy("merchant_id").orderBy("valid_from"))
    days = risk_history_of(rows).select(
        "merchant_id", F.date_sub("valid_from", 1).alias("transaction_date"),
        before("total_transactions").alias("merchant_transactions"), before("chargeback_rate").alias("merchant_chargeback_rate"))
    versions = merchant_versions.select("merchant_id", "effective_from", "effective_to", F.col("risk_tier").alias("merchant_risk_tier"))
    days = as_of_join(days, versions, "merchant_id", "transaction_date", dated=rows).drop("effective_from", "effective_to")
    known = velocity_features(rows, keep=("merchant_id", "transaction_date", "label")).drop("card_token", "transaction_ts")
    return known.join(days, ["merchant_id", "transaction_date"], "left").select(
        "transaction_id", "transaction_date", "txn_count_1h", "txn_count_24h", "txn_count_7d",
        F.coalesce("merchant_transactions", F.lit(0)).cast("long").alias("merchant_transactions"),
        F.coalesce("merchant_chargeback_rate", F.lit(0.0)).alias("merchant_chargeback_rate"),
        F.coalesce("merchant_risk_tier", F.lit("medium")).alias("merchant_risk_tier"), "label")


def find_compromised_merchants(silver: DataFrame, exposure_days: int = EXPOSURE_DAYS) -> DataFrame:
    """For each merchant, how many of its cards turned fraudulent within ``exposure_days`` after a visit,
    and how that compares with all merchants (``lift``).

    Visits are first reduced to one row for each merchant and card, so a busy merchant spreads over its cards.
    """
    fraud = F.coalesce("is_fraudulent", F.lit(False))
    onsets = silver.filter(fraud).groupBy("card_token").agg(F.min("transaction_ts").alias("onset"))
    before = F.col("onset") - F.make_dt_interval(F.lit(exposure_days))
    exposed = (F.col("transaction_ts") >= before) & (F.col("transaction_ts") < F.col("onset"))
    cards = silver.filter(~fraud).join(onsets, "card_token", "left").groupBy("merchant_id", "card_token").agg(
        F.max(F.coalesce(exposed, F.lit(False)).cast("int")).alias("exposed"))
    merchants = cards.groupBy("merchant_id").agg(F.count("*").alias("cards"), F.sum("exposed").alias("exposed_cards"))
    everywhere = Window.partitionBy()  # a row for each merchant
    rate = safe_ratio(F.col("exposed_cards"), F.col("cards"))
    platform = safe_ratio(F.sum("exposed_cards").over(everywhere), F.sum("cards").over(everywhere))
    return merchants.select("merchant_id", "cards", "exposed_cards", rate.alias("exposure_rate"), safe_ratio(rate, platform).alias("lift"))


def chargeback_loss_reserve(chargebacks: DataFrame, facts: DataFrame, as_of) -> DataFrame:
    """Per transaction month, the amount charged back so far and what is still to be expected.

    The months form a development triangle: amounts by transaction month and age in months. How all months
    grew from one age to the next gives a factor for each age, and a month's amount is carried through the
    factors that it has yet to live through. The triangle is as large as the calendar.
    """
    end = F.lit(as_of).cast("date")
    months = lambda first, last: 12 * (F.year(last) - F.year(first)) + F.month(last) - F.month(first)
    known = facts.filter(F.col("transaction_date") <= end).select("transaction_id", "transaction_date")
    aged = chargebacks.filter(F.col("chargeback_date") <= end).join(known, "transaction_id").select(
        F.trunc("transaction_date", "month").alias("transaction_month"),
        F.greatest(months("transaction_date", "chargeback_date"), F.lit(0)).alias("age"), "amount_usd")
    amounts = aged.groupBy("transaction_month", "age").agg(F.sum("amount_usd").cast("double").alias("amount"))
    spine = known.agg(F.trunc(F.min("transaction_date"), "month").alias("first")).filter("first is not null").select(
        F.explode(F.sequence("first", F.trunc(end, "month"), F.expr("interval 1 month"))).alias("transaction_month"))
    cells = spine.withColumn("reached", months("transaction_month", end)).select("*", F.explode(F.sequence(F.lit(0), "reached")).alias("age"))
    by_age = Window.partitionBy("transaction_month").orderBy("age")
    triangle = cells.join(amounts, ["transaction_month", "age"], "left").withColumn(
        "filed", F.sum(F.coalesce("amount", F.lit(0.0))).over(by_age.rowsBetween(Window.unboundedPreceding, 0)))
    grown = triangle.withColumn("next", F.lead("filed").over(by_age)).filter("age < reached")
    factors = grown.groupBy("age").agg(safe_ratio(F.sum("next"), F.sum("filed"), default=1.0).alias("factor"))
    ahead = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, 0)
    to_come = factors.select(F.col("age").alias("reached"), F.product("factor").over(ahead).alias("growth"))
    expected = F.col("filed") * F.coalesce("growth", F.lit(1.0))
    return triangle.filter("age = reached").join(to_come, "reached", "left").select(
        "transaction_month", F.col("filed").alias("filed_amount"), expected.alias("expected_amount"),
        F.round(expected - F.col("filed"), 2).alias("reserve"))
