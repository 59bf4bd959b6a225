"""Insert-only loads of chargebacks and alerts, and the cards over stored views."""

import datetime as dt

from pyspark.sql import functions as F

from payrisk import schemas
from payrisk.operators import warehouse
from payrisk.plans import dashboard_jobs, warehouse_jobs
from payrisk.sources import lake


def rows_of(df):
    return sorted(map(str, df.drop("ingestion_ts").collect()))


def test_chargebacks_load_once_whole_or_in_pieces(spark, odd, tmp_path):
    feed = lake.read_table(spark, odd, "chargebacks")
    load = lambda part, name: warehouse_jobs.load_new_facts(*warehouse.stage_chargebacks(part), str(tmp_path / name), "fct_chargebacks",
                                                            schemas.CHARGEBACK_FACTS, "chargeback_id")
    whole = load(feed, "whole")
    before = sorted(map(str, whole.collect()))
    assert len(before) == whole.select("chargeback_id").distinct().count() > 0 and whole.schema == schemas.CHARGEBACK_FACTS
    assert sorted(map(str, load(feed, "whole").collect())) == before
    middle = feed.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    early = F.unix_micros("received_at") <= middle
    load(feed.filter(early), "pieces")
    assert rows_of(load(feed.filter(~early), "pieces")) == rows_of(whole)


def test_first_fitting_delivery_of_a_chargeback_counts(spark):
    """The chargebacks are made up for the test."""
    day, at = dt.date(2024, 6, 1), dt.datetime(2024, 6, 2)
    row = lambda id_, amount, hours, reason="4837": (id_, "t", day, reason, amount, "open", None, 3, at + dt.timedelta(hours=hours))
    rows = [row("a", 1.005, 5), row("a", 9.0, 6), row("b", float("nan"), 1), row("b", 7.0, 2), row("c", None, 1, "x" * 11), row("d", None, 1, None)]
    staged, rejected = warehouse.stage_chargebacks(spark.createDataFrame(rows, schemas.CHARGEBACKS))
    assert {r["chargeback_id"]: r["amount_usd"] and float(r["amount_usd"]) for r in staged.collect()} == {"a": 1.01, "b": 7.0, "d": None}
    assert sorted(r["chargeback_id"] for r in rejected.collect()) == ["b", "c"]


def test_a_second_alert_load_keeps_reviews(spark, sf01, tmp_path):
    out = str(tmp_path)
    alerts = warehouse_jobs.load_alert_facts(spark, sf01, out)
    first = alerts.collect()
    assert first and alerts.schema == schemas.ALERT_FACTS
    assert len({r["alert_id"] for r in first}) == len({r["transaction_id"] for r in first}) == len(first)
    assert all(len(r["alert_id"]) <= 36 and r["fraud_score"] >= r["alert_threshold"] for r in first)
    reviewed = alerts.withColumn("analyst_action", F.lit("confirmed")).collect()
    spark.createDataFrame(reviewed, schemas.ALERT_FACTS).write.mode("overwrite").parquet(f"{out}/fct_fraud_alerts")
    again = warehouse_jobs.load_alert_facts(spark, sf01, out)
    assert sorted(again.collect(), key=str) == sorted(reviewed, key=str)


def test_cards_come_from_the_stored_views(spark, sf01, tmp_path):
    out = str(tmp_path)
    cards = {(r["dashboard"], r["card"]): r["value"] for r in dashboard_jobs.dashboard_cards(spark, sf01, out).collect()}
    assert len(cards) == 12
    overview, trends, kpis = (lake.read_snapshot(spark, out, view).toPandas() for view in warehouse_jobs.VIEWS)
    close = lambda key, value: abs(cards[key] - value) <= 1e-9 * abs(value)
    assert close(("fraud_operations", "high_risk_rate"), overview.high_risk_count.sum() / overview.total_transactions.sum())
    assert close(("fraud_operations", "chargeback_rate"), overview.chargeback_volume.sum() / overview.total_volume.sum())
    assert close(("chargebacks", "avg_days_to_file"), (trends.avg_days_to_file * trends.chargeback_count).sum() / trends.chargeback_count.sum())
    assert close(("executive", "detection_rate"), kpis.fraud_count.sum() / kpis.total_transactions.sum())
    read = dashboard_jobs.stored_dashboard_cards(spark, out)
    assert all(f"{out}/mv_" in f for f in read.inputFiles())
    empty = [lake.read_snapshot(spark, out, view).limit(0) for view in warehouse_jobs.VIEWS]
    assert {r["value"] for r in dashboard_jobs.measures.dashboard_cards(*empty).collect()} == {0.0}
