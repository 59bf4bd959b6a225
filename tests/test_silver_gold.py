import datetime
import re

import pytest
from pyspark.sql import functions as F

from payrisk.operators import cleaning, gold
from payrisk.plans import gold_jobs, silver_jobs
from tests.compare import assert_same

CASES = [
    (silver_jobs.dedup_transactions, silver_jobs.DEDUPLICATED_TRANSACTIONS_SQL, ()),
    (silver_jobs.split_required, silver_jobs.REQUIRED_SPLIT_SQL, ()),
    (silver_jobs.stage_counts, silver_jobs.STAGE_COUNTS_SQL, ()),
    (gold_jobs.kpi_daily, gold_jobs.KPI_DAILY_SQL, ()),
    (gold_jobs.kpi_overview, gold_jobs.KPI_OVERVIEW_SQL, ()),
    (gold_jobs.fraud_summary_daily, gold_jobs.FRAUD_SUMMARY_DAILY_SQL, ()),
    (gold_jobs.merchant_risk_profiles, gold_jobs.MERCHANT_RISK_PROFILES_SQL, ()),
    (gold_jobs.label_profile, gold_jobs.LABEL_PROFILE_SQL, ()),
]


@pytest.mark.parametrize("query,sql,skip", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_expected_sql(spark, request, which, query, sql, skip):
    lake_dir = request.getfixturevalue(which)
    assert_same(query(spark, lake_dir), sql, lake_dir, skip=skip)


def test_bronze_to_silver_job_matches_sql(spark, odd):
    df = silver_jobs.bronze_to_silver(spark, odd)
    cols = [c for c in df.columns if c != "ingestion_ts"]
    assert_same(df.select(*cols), silver_jobs.SILVER_TRANSACTIONS_SQL, odd)
    assert df.select(F.count_distinct("ingestion_ts")).first()[0] == 1


def test_bronze_json_reads_like_parquet(spark, sf01, tmp_path):
    from payrisk.sources import lake
    src = lake.read_table(spark, sf01, "card_txns")
    path = str(tmp_path / "bronze_json")
    src.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    back = lake.read_bronze(spark, path, fmt="json")
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_silver_written_by_day_replaces_only_present_days(spark, sf01, tmp_path):
    from payrisk.sources import lake
    bronze = lake.read_table(spark, sf01, "card_txns")
    silver_path = str(tmp_path / "silver")
    silver_jobs.run_bronze_to_silver(spark, bronze, silver_path, str(tmp_path / "q"))
    other_days = F.col("transaction_date") != F.lit("2024-06-30").cast("date")
    before = sorted(silver_jobs.read_silver(spark, silver_path).filter(other_days)
                    .select("transaction_id", "ingestion_ts").collect())
    total = silver_jobs.read_silver(spark, silver_path).count()
    one_day = bronze.filter(F.col("transaction_ts").startswith("2024-06-30"))
    silver_jobs.run_bronze_to_silver(spark, one_day, silver_path, str(tmp_path / "q2"),
                                     work_path=str(tmp_path / "w2"))
    after = silver_jobs.read_silver(spark, silver_path)
    assert sorted(after.filter(other_days).select("transaction_id", "ingestion_ts").collect()) == before
    assert after.count() == total


def test_kpis_move_only_their_columns(spark, sf01):
    """What the rows bring to the first shuffle: no card, merchant, channel, currency or country."""
    spark.conf.set("spark.sql.debug.maxToStringFields", 200)
    kpi = gold_jobs.gold.kpi_daily(silver_jobs.load_silver(spark, sf01, columns=gold_jobs.KPI_COLUMNS))
    plan = kpi._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    aggregate = next(line for line in plan.splitlines() if "partial_min(" in line)
    moved = re.sub(r"isnull\(\w+#\d+\)", "", aggregate)  # which values are null takes one number
    assert "fraud_score" in moved and not any(c in moved for c in ("card_token", "merchant_id", "channel", "currency_code", "country_code"))


def test_the_most_complete_of_equal_copies_stays(spark):
    """The copies are made up for the test."""
    columns = silver_jobs.cleaning.BRONZE_OUTPUT
    row = dict.fromkeys(columns) | {"transaction_id": "a", "transaction_ts": "2024-06-01T10:00:00Z", "amount_usd": 5.0}
    rows = [row | {"channel": "pos"}, row | {"merchant_id": "M"}, row, row | {"merchant_id": "M", "country_code": "US"}]
    bronze = spark.createDataFrame(rows, silver_jobs.schemas.LANDED_BRONZE)
    kept = silver_jobs.cleaning.deduplicate(bronze).collect()
    assert [(r["merchant_id"], r["country_code"], r["channel"]) for r in kept] == [("M", "US", None)]
    narrow = silver_jobs.cleaning.deduplicate(bronze, columns=("transaction_id", "country_code")).collect()
    assert [tuple(r) for r in narrow] == [("a", "US")]


def test_clean_transactions_keeps_every_row_and_tidies_it(spark, sf01):
    raw, clean = silver_jobs.load_bronze(spark, sf01), silver_jobs.clean_transactions(spark, sf01)
    assert clean.count() == raw.count()
    wrong = "channel != lower(trim(channel)) or currency_code is null or amount_usd < 0 or processing_latency_ms is null or transaction_date != to_date(transaction_ts)"
    assert clean.filter(wrong).count() == 0 and clean.filter("amount_usd is null").count() == raw.filter("amount_usd is null").count()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_reported_figures_are_those_of_the_first_run(spark, request, which):
    """Each day's reported figures equal the KPIs made from only the rows that had landed by then."""
    lake_dir = request.getfixturevalue(which)
    bronze = silver_jobs.load_bronze(spark, lake_dir)
    got = {r["transaction_date"]: r for r in gold_jobs.kpi_restatements(spark, lake_dir).collect()}
    current = {r["transaction_date"]: r for r in gold_jobs.kpi_daily(spark, lake_dir).collect()}
    assert set(current) <= set(got)
    assert all(got[day]["current_transactions"] == r["total_transactions"] for day, r in current.items())
    assert any(r["reported_transactions"] != r["current_transactions"] for r in got.values())
    for day in sorted(got)[::60]:
        seen = bronze.filter(F.col("landed_at") < F.lit(datetime.datetime.combine(day, datetime.time(2)) + datetime.timedelta(days=1)))
        kpi = gold.kpi_daily(cleaning.bronze_to_silver(seen)).filter(F.col("transaction_date") == day).first()
        want = (kpi["total_transactions"], kpi["total_volume"], kpi["actual_fraud_count"], kpi["fraud_detection_rate"]) if kpi else (0, 0, 0, 0)
        names = ("transactions", "volume", "fraud", "detection_rate")
        assert [got[day][f"reported_{n}"] for n in names] == pytest.approx(list(want), nan_ok=True), day


def test_work_table_is_compressed_like_silver(spark, sf01, tmp_path):
    import pyarrow.parquet as pq
    silver_jobs.run_bronze_to_silver(spark, silver_jobs.load_bronze(spark, sf01).limit(100), str(tmp_path / "silver"), str(tmp_path / "bad"))
    files = [*tmp_path.glob("silver/*/*.parquet"), *tmp_path.glob("silver_work/*/*.parquet")]
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
