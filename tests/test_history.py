"""Merchants, cards and chargebacks as of a given time."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from payrisk.operators import history, warehouse
from payrisk.plans import history_jobs
from payrisk.plans.silver_jobs import load_silver
from payrisk.sources.lake import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_expected_sql(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    assert_same(history_jobs.merchant_risk_with_history(spark, lake_dir), history_jobs.RISK_HISTORY_SQL, lake_dir)
    assert_same(history_jobs.find_compromised_merchants(spark, lake_dir), history_jobs.COMPROMISED_MERCHANTS_SQL, lake_dir)


def test_later_events_change_labels_only(spark, sf01, tmp_path):
    silver, chargebacks = load_silver(spark, sf01), read_table(spark, sf01, "chargebacks")
    merchants, updates = read_table(spark, sf01, "merchants"), read_table(spark, sf01, "merchant_updates")
    day = dt.date(2024, 3, 1)
    then = history.transaction_features(silver.filter(F.col("transaction_date") <= day),
                                        warehouse.scd2_merge(merchants, updates.filter(F.col("effective_date") <= day)),
                                        chargebacks.filter(F.col("chargeback_date") <= day)).drop("label")
    now = history_jobs.transaction_features(spark, sf01, str(tmp_path))
    assert now.count() == silver.count() == now.select("transaction_id").distinct().count()
    known = now.filter(F.col("transaction_date") <= day).drop("label")
    assert then.exceptAll(known).count() == 0 and known.exceptAll(then).count() == 0
    assert known.filter("merchant_transactions > 0 and merchant_chargeback_rate > 0").count() > 0
    charged_back = now.join(chargebacks.select("transaction_id").distinct(), "transaction_id")
    assert charged_back.filter("label is null or not label").count() == 0


def test_a_planted_compromised_merchant_stands_out(spark):
    """The visits are made up: ten cards shop at BAD, and fraud begins on them ten days later."""
    rows = []
    for card in range(40):
        at = dt.datetime(2024, 5, 1) + dt.timedelta(hours=card)
        rows += [(f"c{card}", f"M{card % 5}", at, False), (f"c{card}", f"M{card % 5}", at, None)]
        if card < 10:
            rows += [(f"c{card}", "BAD", at, False), (f"c{card}", "M9", at + dt.timedelta(days=10), True), (f"c{card}", "LATE", at + dt.timedelta(days=11), False)]
    silver = spark.createDataFrame(rows, "card_token string, merchant_id string, transaction_ts timestamp, is_fraudulent boolean")
    found = {r["merchant_id"]: r for r in history.find_compromised_merchants(silver).collect()}
    assert found["BAD"]["exposure_rate"] == 1.0 and found["BAD"]["lift"] == max(r["lift"] for r in found.values())
    assert found["LATE"]["exposed_cards"] == 0 and "M9" not in found and found["M0"]["cards"] == 8


def test_reserve_follows_the_development_triangle(spark, sf01):
    as_of = dt.date(2024, 6, 30)
    index = lambda d: d.year * 12 + d.month
    facts = {r[0]: r[1] for r in history_jobs.facts_from_lake(spark, sf01).select("transaction_id", "transaction_date").collect() if r[1] <= as_of}
    staged, _ = warehouse.stage_chargebacks(read_table(spark, sf01, "chargebacks"))
    cells = defaultdict(float)
    for r in staged.collect():
        if r["transaction_id"] in facts and r["chargeback_date"] <= as_of:
            month = index(facts[r["transaction_id"]])
            cells[month, max(0, index(r["chargeback_date"]) - month)] += float(r["amount_usd"] or 0)
    last, months = index(as_of), range(index(min(facts.values())), index(as_of) + 1)
    filed = lambda m, a: sum(cells[m, k] for k in range(a + 1))
    want = {}
    for m in months:
        expected = filed(m, last - m)
        for a in range(last - m, len(months)):
            older = [k for k in months if last - k > a]
            below = sum(filed(k, a) for k in older)
            expected *= sum(filed(k, a + 1) for k in older) / below if below else 1.0
        want[m] = (filed(m, last - m), expected)
    got = {index(r["transaction_month"]): r for r in history_jobs.chargeback_loss_reserve(spark, sf01).collect()}
    assert set(got) == set(months)
    for m, (now, expected) in want.items():
        assert (got[m]["filed_amount"], got[m]["expected_amount"]) == (pytest.approx(now), pytest.approx(expected))
        assert got[m]["reserve"] == pytest.approx(expected - now, abs=0.006)
    assert sum(r["reserve"] for r in got.values()) > 0


def test_features_read_stored_transactions(spark, tmp_path):
    """Two made-up payments at one merchant; the first is charged back the next day."""
    at = lambda day: dt.datetime(2024, 5, day, 12)
    silver = spark.createDataFrame([("a", "c", at(1), at(1).date(), "M", False), ("b", "c", at(3), at(3).date(), "M", None)],
                                   "transaction_id string, card_token string, transaction_ts timestamp, transaction_date date, merchant_id string, is_fraudulent boolean")
    versions = spark.createDataFrame([("M", dt.date(2024, 5, 1), dt.date(9999, 12, 31), "high")], "merchant_id string, effective_from date, effective_to date, risk_tier string")
    chargebacks = spark.createDataFrame([("a", at(2).date())], "transaction_id string, chargeback_date date")
    path = str(tmp_path / "rows")
    made = history.transaction_features(silver, versions, chargebacks, store=lambda rows: history_jobs.stored(rows, path))
    assert made.inputFiles() and all(path in f for f in made.inputFiles())
    assert {r["transaction_id"]: tuple(r)[2:] for r in made.collect()} == {"a": (1, 1, 1, 0, 0.0, "high", True), "b": (1, 1, 2, 1, 1.0, "high", None)}
