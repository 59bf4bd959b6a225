import datetime as dt

import pytest
from pyspark.sql import functions as F

from payrisk.operators import warehouse
from payrisk.plans import dashboard_jobs, warehouse_jobs
from tests.compare import assert_same

CASES = [
    (warehouse_jobs.stage_transactions, warehouse_jobs.STAGED_TRANSACTIONS_SQL, ("ingestion_ts",)),
    (warehouse_jobs.apply_chargebacks, warehouse_jobs.FLAGGED_FACTS_SQL, ()),
    (warehouse_jobs.warehouse_daily_load, warehouse_jobs.FACT_TABLE_SQL, ("ingestion_ts",)),
    (warehouse_jobs.mv_fraud_overview, warehouse_jobs.FRAUD_OVERVIEW_SQL, ()),
    (warehouse_jobs.mv_chargeback_trends, warehouse_jobs.CHARGEBACK_TRENDS_SQL, ()),
    (warehouse_jobs.mv_daily_kpis, warehouse_jobs.DAILY_KPIS_SQL, ()),
    (warehouse_jobs.restrict_rows, warehouse_jobs.VISIBLE_ROWS_SQL, ()),
    (dashboard_jobs.overview_totals, dashboard_jobs.OVERVIEW_TOTALS_SQL, ()),
    (dashboard_jobs.high_risk_rate, dashboard_jobs.HIGH_RISK_RATE_SQL, ()),
    (dashboard_jobs.weighted_fraud_score, dashboard_jobs.WEIGHTED_FRAUD_SCORE_SQL, ()),
    (dashboard_jobs.chargeback_volume_rate, dashboard_jobs.CHARGEBACK_VOLUME_RATE_SQL, ()),
    (dashboard_jobs.fraud_rate_band, dashboard_jobs.FRAUD_RATE_BAND_SQL, ()),
    (dashboard_jobs.fraud_trend, dashboard_jobs.FRAUD_TREND_SQL, ()),
    (dashboard_jobs.risk_channel_matrix, dashboard_jobs.RISK_CHANNEL_MATRIX_SQL, ()),
    (dashboard_jobs.measure_breakdown, dashboard_jobs.MEASURE_BREAKDOWN_SQL, ()),
    (dashboard_jobs.chargeback_totals, dashboard_jobs.CHARGEBACK_TOTALS_SQL, ()),
    (dashboard_jobs.weighted_days_to_file, dashboard_jobs.WEIGHTED_DAYS_TO_FILE_SQL, ()),
    (dashboard_jobs.rolling_30d_chargebacks, dashboard_jobs.ROLLING_30D_CHARGEBACKS_SQL, ()),
    (dashboard_jobs.mom_chargeback_growth, dashboard_jobs.MOM_CHARGEBACK_GROWTH_SQL, ()),
    (dashboard_jobs.forecast_next_month, dashboard_jobs.FORECAST_NEXT_MONTH_SQL, ()),
    (dashboard_jobs.executive_rates, dashboard_jobs.EXECUTIVE_RATES_SQL, ()),
    (dashboard_jobs.latency_and_volume, dashboard_jobs.LATENCY_AND_VOLUME_SQL, ()),
    (dashboard_jobs.kpi_vs_target, dashboard_jobs.KPI_VS_TARGET_SQL, ()),
    (dashboard_jobs.days_to_file_histogram, dashboard_jobs.DAYS_TO_FILE_HISTOGRAM_SQL, ()),
]


@pytest.mark.parametrize("query,sql,skip", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_expected_sql(spark, request, which, query, sql, skip):
    lake_dir = request.getfixturevalue(which)
    df = query(spark, lake_dir)
    assert_same(df, sql, lake_dir, columns=[c for c in df.columns if c not in skip])


def test_daily_load_rerun_changes_nothing(spark, sf01, tmp_path):
    out = str(tmp_path / "wh")
    silver = warehouse_jobs.load_silver(spark, sf01)
    cbs = warehouse_jobs.lake.read_table(spark, sf01, "chargebacks")
    merchants = warehouse_jobs.lake.read_table(spark, sf01, "merchants")
    first = warehouse_jobs.daily_load(spark, silver, cbs, merchants, out).collect()
    second = warehouse_jobs.daily_load(spark, silver, cbs, merchants, out).collect()
    assert sorted(first) == sorted(second)


def test_append_new_inserts_each_key_once_and_is_idempotent(spark):
    # Made-up staged rows: a repeated key within the batch and one key already loaded.
    staged = spark.createDataFrame(
        [("a", 1.0), ("a", 1.0), ("b", 2.0), ("c", 3.0)], "transaction_id string, v double")
    target = spark.createDataFrame([("c", 3.0, False, None)],
                                   "transaction_id string, v double, chargeback_flag boolean, ingestion_ts timestamp")
    inserted = warehouse.append_new(target, staged)
    assert sorted(r["transaction_id"] for r in inserted.collect()) == ["a", "b"]
    assert {r["chargeback_flag"] for r in inserted.collect()} == {False}
    again = warehouse.append_new(target.unionByName(inserted), staged)
    assert again.count() == 0


def test_apply_chargebacks_leaves_null_flag_alone(spark):
    facts = spark.createDataFrame(
        [("t1", False, False), ("t2", None, False), ("t3", False, None), ("t4", True, True)],
        "transaction_id string, chargeback_flag boolean, is_fraudulent boolean")
    cbs = spark.createDataFrame([("t1",), ("t1",), ("t2",), ("t3",), ("zz",)], "transaction_id string")
    got = {r["transaction_id"]: (r["chargeback_flag"], r["is_fraudulent"])
           for r in warehouse.apply_chargebacks(facts, cbs).collect()}
    assert got == {"t1": (True, True), "t2": (None, False), "t3": (True, True), "t4": (True, True)}


def test_scd2_versions(spark):
    # Made-up merchant snapshot and change feed.
    merchants = spark.createDataFrame(
        [("M1", "Shop", "1", "Cat", "US", 0.01, "low", 0.01, dt.date(2020, 1, 1), "X")],
        warehouse_jobs.schemas.MERCHANTS)
    updates = spark.createDataFrame([
        (1, "M1", dt.date(2023, 1, 1), "Shop", "1", "Cat", "low", "US", "X", dt.datetime(2023, 1, 1)),
        (2, "M1", dt.date(2023, 2, 1), "Shop", "1", "Cat", "high", "US", "X", dt.datetime(2023, 2, 1)),
        (3, "M1", dt.date(2023, 2, 1), "Shop", "1", "Cat", "critical", "US", "X", dt.datetime(2023, 2, 2)),
        (4, "M1", dt.date(2023, 3, 1), "Shop", "1", "Cat", "critical", "US", "X", dt.datetime(2023, 3, 1)),
        (5, "M2", dt.date(2023, 4, 1), "New", "2", "Cat", None, "GB", None, dt.datetime(2023, 4, 1)),
    ], warehouse_jobs.schemas.MERCHANT_UPDATES)
    rows = warehouse.scd2_merge(merchants, updates).orderBy("merchant_id", "effective_from").collect()
    got = [(r["merchant_id"], str(r["effective_from"]), str(r["effective_to"]), r["risk_tier"], r["is_current"])
           for r in rows]
    assert got == [("M1", "2020-01-01", "2023-02-01", "low", False),
                   ("M1", "2023-02-01", "9999-12-31", "critical", True),
                   ("M2", "2023-04-01", "9999-12-31", None, True)]
    assert len({r["merchant_sk"] for r in rows}) == len(rows)
    again = warehouse.scd2_merge(merchants, updates).orderBy("merchant_id", "effective_from").collect()
    assert again == rows


def test_dim_date_calendar(spark):
    cal = {r["date_key"]: r for r in warehouse.dim_date(spark).collect()}
    assert len(cal) == 4018
    d = cal[dt.date(2024, 6, 30)]
    assert (d["year"], d["quarter"], d["month"], d["month_name"], d["day_of_week"], d["day_name"],
            d["is_weekend"], d["is_holiday"]) == (2024, 2, 6, "June", 0, "Sunday", True, False)


def test_stage_rejects_values_that_do_not_fit(spark):
    rows = [("ok", 1.234, 0.5, "US"), ("nan", float("nan"), 0.5, "US"), ("big", 1e12, 0.5, "US"),
            ("cc", 1.0, 0.5, "USA"), ("score", 1.0, 12.0, "US")]
    silver = spark.createDataFrame(rows, "transaction_id string, amount_usd double, fraud_score double, "
                                         "country_code string")
    for c in warehouse_jobs.schemas.SILVER_COLUMNS:
        if c not in silver.columns:
            silver = silver.withColumn(c, F.lit(None).cast(warehouse_jobs.schemas.SILVER[c].dataType))
    staged, rejected = warehouse.stage_transactions(silver.select(*warehouse_jobs.schemas.SILVER_COLUMNS))
    assert [r["transaction_id"] for r in staged.collect()] == ["ok"]
    assert float(staged.first()["amount_usd"]) == 1.23
    reasons = {r["transaction_id"]: r["reject_reason"] for r in rejected.collect()}
    assert set(reasons) == {"nan", "big", "cc", "score"} and all(reasons.values())


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_chargeback_outcomes_by_reason(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    assert_same(dashboard_jobs.chargeback_outcomes_by_reason(spark, lake_dir),
                dashboard_jobs.CHARGEBACK_OUTCOMES_SQL, lake_dir)


def test_incremental_load_rewrites_only_changed_days(spark, sf01, tmp_path):
    from payrisk.operators import cleaning
    out = str(tmp_path / "wh")
    bronze = warehouse_jobs.lake.read_table(spark, sf01, "card_txns")
    cbs = warehouse_jobs.lake.read_table(spark, sf01, "chargebacks")
    merchants = warehouse_jobs.lake.read_table(spark, sf01, "merchants")
    early = cleaning.bronze_to_silver(bronze.filter(F.col("landed_at") < F.lit("2024-04-01").cast("timestamp")))
    warehouse_jobs.daily_load(spark, early, cbs.limit(0), merchants, out, refresh=False)
    first = {r["transaction_id"]: r["ingestion_ts"] for r in
             warehouse_jobs.read_facts(spark, out).select("transaction_id", "ingestion_ts").collect()}
    facts = warehouse_jobs.daily_load(spark, warehouse_jobs.load_silver(spark, sf01), cbs, merchants, out,
                                      refresh=False)
    cols = [c for c in facts.columns if c != "ingestion_ts"]
    assert_same(facts.select(*cols), warehouse_jobs.FACT_TABLE_SQL, sf01)
    second = {r["transaction_id"]: r["ingestion_ts"] for r in facts.select("transaction_id", "ingestion_ts").collect()}
    assert all(second[k] == v for k, v in first.items())


def test_rows_added_between_two_chargeback_runs_survive(spark, tmp_path):
    path, day = str(tmp_path / "facts"), dt.date(2024, 6, 1)
    fact = lambda *ids: spark.createDataFrame([(i, False, False, day) for i in ids],
                                              "transaction_id string, chargeback_flag boolean, is_fraudulent boolean, transaction_date date")
    cbs = lambda *ids: spark.createDataFrame([(i,) for i in ids], "transaction_id string")
    warehouse_jobs.lake.write_table(fact("a", "b"), path, partition_by=("transaction_date",))
    warehouse_jobs.apply_chargebacks_to_table(spark, path, cbs("a"), str(tmp_path / "scratch"))
    fact("c").write.mode("append").partitionBy("transaction_date").parquet(path)
    later = fact("d").withColumn("transaction_date", F.lit(dt.date(2024, 6, 2)))
    later.write.mode("append").partitionBy("transaction_date").parquet(path)
    warehouse_jobs.apply_chargebacks_to_table(spark, path, cbs("a", "d"), str(tmp_path / "scratch"))
    flags = {r["transaction_id"]: r["chargeback_flag"] for r in spark.read.parquet(path).collect()}
    assert flags == {"a": True, "b": False, "c": False, "d": True}


def test_overwriting_a_table_leaves_no_old_partition(spark, tmp_path):
    path = str(tmp_path / "table")
    for day in (1, 2):
        warehouse_jobs.lake.write_table(spark.createDataFrame([(day, "x")], "day int, v string"), path, partition_by=("day",))
    assert [r["day"] for r in spark.read.parquet(path).collect()] == [2]


def test_failing_views_leave_the_old_facts(spark, sf01, tmp_path, monkeypatch):
    out, lake = str(tmp_path / "wh"), warehouse_jobs.lake
    silver = warehouse_jobs.load_silver(spark, sf01).filter("transaction_date >= '2024-06-20'")
    cbs, merchants = lake.read_table(spark, sf01, "chargebacks"), lake.read_table(spark, sf01, "merchants")
    warehouse_jobs.daily_load(spark, silver.filter("transaction_date < '2024-06-25'"), cbs.limit(0), merchants, out)
    read = lambda: sorted(map(tuple, warehouse_jobs.read_facts(spark, out).select("transaction_id", "chargeback_flag").collect()))
    before, view = read(), lake.snapshot_path(spark, out, "mv_daily_kpis")

    def fail(*args):
        raise RuntimeError("no space left")
    # While the views are built, once the new days are written, and right before all becomes current.
    for module, step in ((warehouse_jobs.warehouse, "mv_daily_kpis"), (warehouse_jobs, "write_views"), (lake, "register_versions")):
        with monkeypatch.context() as patch:
            patch.setattr(module, step, fail)
            with pytest.raises(RuntimeError, match="no space left"):
                warehouse_jobs.daily_load(spark, silver, cbs, merchants, out)
        assert read() == before and lake.snapshot_path(spark, out, "mv_daily_kpis") == view
    warehouse_jobs.daily_load(spark, silver, cbs, merchants, out)
    assert len(read()) == silver.count() and lake.snapshot_path(spark, out, "mv_daily_kpis") != view


def test_a_load_commits_days_and_views_once_and_reads_changed_days_only(spark, sf01, tmp_path):
    out, lake = str(tmp_path / "wh"), warehouse_jobs.lake
    silver = warehouse_jobs.load_silver(spark, sf01).filter("transaction_date >= '2024-06-25'")
    cbs, merchants = lake.read_table(spark, sf01, "chargebacks"), lake.read_table(spark, sf01, "merchants")
    commits = lambda: len(list((tmp_path / "wh" / lake.CATALOG).glob("*.parquet")))
    warehouse_jobs.daily_load(spark, silver.filter("transaction_date < '2024-06-28'"), cbs, merchants, out)
    days = lake.partition_paths(spark, out, "fct_transactions")
    assert commits() == 1 and len(days) == 3
    warehouse_jobs.daily_load(spark, silver, cbs, merchants, out)
    later = lake.partition_paths(spark, out, "fct_transactions")
    assert commits() == 2 and len(later) == 6 and days.items() <= later.items()
    one_day = warehouse_jobs.read_facts(spark, out).filter("transaction_date = '2024-06-29'")
    assert len(one_day.inputFiles()) > 0 and "PartitionFilters: [isnotnull(transaction_date" in one_day._jdf.queryExecution().toString()


def test_views_refresh_and_dimensions_reload(spark, sf01, tmp_path):
    out = str(tmp_path / "wh")
    counts = {r["view_name"]: r["row_count"] for r in warehouse_jobs.refresh_views(spark, sf01, out).collect()}
    assert counts == {name: warehouse_jobs.lake.read_snapshot(spark, out, name).count() for name in warehouse_jobs.VIEWS} and all(counts.values())
    first, second = (warehouse_jobs.reload_dimension(spark, sf01, out).collect() for _ in range(2))
    assert sorted(first) == sorted(second) == sorted(warehouse_jobs.lake.read_table(spark, sf01, "card_bins").collect())


def test_charged_back_days_are_written_by_day_once(spark, tmp_path):
    """Made-up facts of three days, one of them charged back: only that day is prepared, in its own folder."""
    path, scratch = str(tmp_path / "facts"), tmp_path / "scratch"
    rows = [(str(day), False, False, dt.date(2024, 6, day)) for day in (1, 2, 3)]
    facts = spark.createDataFrame(rows, "transaction_id string, chargeback_flag boolean, is_fraudulent boolean, transaction_date date")
    warehouse_jobs.lake.write_table(facts, path, partition_by=("transaction_date",))
    named = spark.createDataFrame([("2",), ("unknown",)], "transaction_id string")
    days = warehouse_jobs.apply_chargebacks_to_table(spark, path, named, str(scratch))
    assert [r[0] for r in days.collect()] == [dt.date(2024, 6, 2)]
    assert [p.name for p in scratch.glob("*/transaction_date=*")] == ["transaction_date=2024-06-02"]
    assert warehouse_jobs.apply_chargebacks_to_table(spark, path, named, str(scratch)).count() == 0
    assert {r["transaction_id"]: r["is_fraudulent"] for r in spark.read.parquet(path).collect()} == {"1": False, "2": True, "3": False}
