"""Warehouse load, stored views and dimensions over a lake folder.

The fact table is partitioned by day and a load rewrites only the days it changes. Views and
dimensions are small and written whole. All are versioned (``payrisk.sources.lake``): new versions go to
new folders, and one catalog commit names the folder of every changed day and view, so readers see a load
whole or not at all.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk import schemas
from payrisk.operators import scoring, warehouse
from payrisk.plans.silver_jobs import SILVER_CTES, load_silver
from payrisk.session import new_run_dir
from payrisk.sources import lake

DEFAULT_AS_OF = _dt.date(2024, 6, 30)
VIEWS = ("mv_fraud_overview", "mv_chargeback_trends", "mv_daily_kpis")


def staged_from_lake(spark: SparkSession, lake_dir: str, now=None) -> tuple[DataFrame, DataFrame]:
    return warehouse.stage_transactions(load_silver(spark, lake_dir, now=now))


def stage_transactions(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage silver into the typed fact shape; rejected rows are stored with their reason."""
    staged, rejected = staged_from_lake(spark, lake_dir)
    out_dir = out_dir or new_run_dir(spark, "stage_transactions")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return staged


def facts_from_lake(spark: SparkSession, lake_dir: str, now=None) -> DataFrame:
    """The fact table a first load produces, as a lazy plan: stage -> insert into an empty
    fact table -> apply all chargebacks."""
    staged, _ = staged_from_lake(spark, lake_dir, now=now)
    inserted = warehouse.append_new(None, staged, now=now, unique_keys=True)
    flagged = warehouse.apply_chargebacks(inserted, lake.read_table(spark, lake_dir, "chargebacks"))
    return flagged.select(*schemas.FACT_COLUMNS)


FACT_TABLE = "fct_transactions"


def read_facts(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """The transaction facts as of the last load that finished; none before the first."""
    return lake.read_partitions(spark, warehouse_root, FACT_TABLE, schemas.FACTS, lake.partition_paths(spark, warehouse_root, FACT_TABLE))


def charged_back_days(facts: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """The dates of facts that have a chargeback but not its flag yet."""
    return facts.filter("not chargeback_flag").select("transaction_id", "transaction_date").join(
        chargebacks.select("transaction_id"), "transaction_id", "left_semi").select("transaction_date")


def daily_load(spark: SparkSession, silver: DataFrame, chargebacks: DataFrame, merchants: DataFrame,
               warehouse_root: str, as_of=DEFAULT_AS_OF, now=None, refresh: bool = True) -> DataFrame:
    """Rerunnable load: stage -> insert unseen ids -> flag charged-back ones -> rewrite only the
    day partitions that changed -> refresh the three views. Returns the fact table.

    Days change that receive new transactions or newly charged-back ones; three columns of the table
    tell which. They are written to new folders, as are the views, and become current together in one
    catalog commit at the very end: a load that dies before leaves readers the old facts and views. A
    rerun with the same inputs finds no changed day. Rows rejected by staging are stored with their
    reason under the load's as-of date.
    """
    root = warehouse_root.rstrip("/")
    staged, rejected = warehouse.stage_transactions(silver)
    rejected.withColumn("load_date", F.lit(as_of).cast("date")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("load_date") \
        .parquet(f"{root}/staging_rejects")
    current = lake.partition_paths(spark, root, FACT_TABLE)
    target = lake.read_partitions(spark, root, FACT_TABLE, schemas.FACTS, current)
    new_rows = f"{root}/_staging/{uuid.uuid4().hex[:12]}"
    warehouse.append_new(target if current else None, staged, now=now, unique_keys=True) \
        .select(*schemas.FACT_COLUMNS).write.option("compression", lake.COMPRESSION).parquet(new_rows)
    inserted = spark.read.schema(schemas.FACTS).parquet(new_rows)
    # At most a row for each day of history.
    days = [r[0] for r in inserted.select("transaction_date").union(charged_back_days(target, chargebacks)).distinct().collect()]

    entries = []
    if days:
        merged = target.filter(F.col("transaction_date").isin(days)).unionByName(inserted)
        entries = lake.write_partition_versions(warehouse.apply_chargebacks(merged, chargebacks).select(*schemas.FACT_COLUMNS),
                                                root, FACT_TABLE, "transaction_date")
    if refresh:
        after = lake.read_partitions(spark, root, FACT_TABLE, schemas.FACTS, current | {name: path for name, _, path in entries})
        entries += write_views(after, chargebacks, merchants, root, as_of)
    if entries:
        lake.register_versions(spark, root, entries)
    return read_facts(spark, root)


def write_views(facts: DataFrame, chargebacks: DataFrame, merchants: DataFrame, warehouse_root: str,
                as_of=DEFAULT_AS_OF) -> list[tuple[str, str, str]]:
    """Write new versions of the three views, not yet visible to readers."""
    return [lake.write_version(view, warehouse_root, name)
            for name, view in build_views(facts, chargebacks, merchants, as_of).items()]


def refresh_views_of(facts: DataFrame, chargebacks: DataFrame, merchants: DataFrame,
                     warehouse_root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild and publish the three views; one row per view with its row count."""
    spark = facts.sparkSession
    versions = write_views(facts, chargebacks, merchants, warehouse_root, as_of)
    lake.register_versions(spark, warehouse_root, versions)
    counts = [(name, spark.read.parquet(path).count()) for name, _, path in versions]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def build_views(facts: DataFrame, chargebacks: DataFrame, merchants: DataFrame, as_of) -> dict:
    return {
        "mv_fraud_overview": warehouse.mv_fraud_overview(facts, merchants, as_of),
        "mv_chargeback_trends": warehouse.mv_chargeback_trends(chargebacks, facts, as_of),
        "mv_daily_kpis": warehouse.mv_daily_kpis(facts, as_of),
    }


def warehouse_daily_load(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "warehouse")
    return daily_load(spark, load_silver(spark, lake_dir),
                      lake.read_table(spark, lake_dir, "chargebacks"),
                      lake.read_table(spark, lake_dir, "merchants"), out_dir)


def refresh_views(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "warehouse")
    facts = daily_load(spark, load_silver(spark, lake_dir), lake.read_table(spark, lake_dir, "chargebacks"),
                       lake.read_table(spark, lake_dir, "merchants"), out_dir, refresh=False)
    return refresh_views_of(facts, lake.read_table(spark, lake_dir, "chargebacks"),
                            lake.read_table(spark, lake_dir, "merchants"), out_dir)


def apply_chargebacks_to_table(spark: SparkSession, facts_path: str, chargebacks: DataFrame,
                               scratch_dir: str) -> list:
    """Flag charged-back facts in a fact table partitioned by ``transaction_date``, rewriting
    only the date partitions that change, which three columns tell. They are first written by day to a
    new scratch folder (so the plan no longer reads the table) and then copied in as they are with a
    dynamic partition overwrite. Returns the rewritten dates as a DataFrame."""
    facts = spark.read.parquet(facts_path)
    # At most a row for each day of history.
    days = charged_back_days(facts, chargebacks).distinct().filter("transaction_date is not null").collect()
    if days:
        changed = warehouse.apply_chargebacks(facts.filter(F.col("transaction_date").isin([d[0] for d in days])), chargebacks)
        scratch = f"{scratch_dir}/{uuid.uuid4().hex[:12]}"  # an earlier run's days must not come back
        lake.write_table(changed.select(*facts.columns), scratch, partition_by=("transaction_date",))
        lake.replace_partitions(spark.read.schema(facts.schema).parquet(scratch).select(*facts.columns), facts_path, ("transaction_date",))
    return spark.createDataFrame(days, facts.select("transaction_date").schema)


def apply_chargebacks(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage silver as facts with the flag false, write them by day, then flag charged-back
    transactions rewriting only the touched days."""
    out_dir = out_dir or new_run_dir(spark, "apply_chargebacks")
    staged, _ = staged_from_lake(spark, lake_dir)
    facts = staged.withColumn("chargeback_flag", F.lit(False)).select(*schemas.FACT_COLUMNS)
    facts_path = f"{out_dir}/fct_transactions"
    lake.write_table(facts, facts_path, partition_by=("transaction_date",))
    apply_chargebacks_to_table(spark, facts_path, lake.read_table(spark, lake_dir, "chargebacks"),
                               f"{out_dir}/_changed_partitions")
    return spark.read.parquet(facts_path).select("transaction_id", "chargeback_flag", "is_fraudulent")


def mv_fraud_overview(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return warehouse.mv_fraud_overview(facts_from_lake(spark, lake_dir),
                                       lake.read_table(spark, lake_dir, "merchants"), as_of)


def mv_chargeback_trends(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return warehouse.mv_chargeback_trends(lake.read_table(spark, lake_dir, "chargebacks"),
                                          facts_from_lake(spark, lake_dir), as_of)


def mv_daily_kpis(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return warehouse.mv_daily_kpis(facts_from_lake(spark, lake_dir), as_of)


def restrict_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    return warehouse.visible_rows(facts_from_lake(spark, lake_dir),
                                  lake.read_table(spark, lake_dir, "access_grants"))


def scd2_merge(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the versioned merchant dimension and publish it whole."""
    out_dir = out_dir or new_run_dir(spark, "dimensions")
    dim = warehouse.scd2_merge(lake.read_table(spark, lake_dir, "merchants"),
                               lake.read_table(spark, lake_dir, "merchant_updates"))
    return spark.read.parquet(lake.publish_snapshot(dim, out_dir, "dim_merchants"))


def reload_dimension(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the card BIN dimension (and the calendar dimension) whole; returns the BINs."""
    out_dir = out_dir or new_run_dir(spark, "dimensions")
    bins = lake.read_table(spark, lake_dir, "card_bins")
    lake.publish_snapshot(warehouse.dim_date(spark), out_dir, "dim_date")
    return spark.read.schema(schemas.CARD_BINS).parquet(
        lake.publish_snapshot(bins, out_dir, "dim_card_bins"))


def append_to_facts(spark: SparkSession, facts_path: str, staged: DataFrame, now=None,
                    work_path: str | None = None) -> DataFrame:
    """Insert-only merge into a stored fact table: compute the rows whose id the table lacks,
    write them to a work table first (so the append never reads the table it writes), append
    them, and return the inserted rows. Running it again with the same staged rows inserts
    nothing."""
    target = spark.read.parquet(facts_path)
    work_path = work_path or f"{facts_path.rstrip('/')}_work/inserted-{uuid.uuid4().hex[:12]}"
    warehouse.append_new(target, staged, now=now).select(*target.columns) \
        .write.mode("overwrite").parquet(work_path)
    inserted = spark.read.parquet(work_path)
    inserted.write.mode("append").parquet(facts_path)
    return inserted


def load_new_facts(staged: DataFrame, rejected: DataFrame, warehouse_root: str, table: str, schema, key: str, now=None) -> DataFrame:
    """Add the staged rows whose key the fact table lacks; returns the whole table.

    Rows that are there already stay as they are, with whatever has been entered since. Each load stores its
    rejected rows under its own time.
    """
    spark, path = staged.sparkSession, f"{warehouse_root.rstrip('/')}/{table}"
    target = lake.read_existing(spark, path, schema)
    if target is None:
        target = spark.createDataFrame([], schema)
        target.write.parquet(path)
    fresh = warehouse.append_new(target, staged, key=key, now=now, unique_keys=True,
                                 defaults={"ingestion_ts": F.current_timestamp() if now is None else F.lit(now).cast("timestamp")})
    # Written aside first: an append must not read the table that it writes.
    work = f"{warehouse_root.rstrip('/')}/_staging/{uuid.uuid4().hex[:12]}"
    fresh.select(*schema.fieldNames()).write.parquet(work)
    spark.read.schema(schema).parquet(work).write.mode("append").parquet(path)
    rejected.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(f"{path}_rejects")
    return spark.read.schema(schema).parquet(path)


def load_chargeback_facts(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the chargeback feed into its fact table, each chargeback once."""
    staged, rejected = warehouse.stage_chargebacks(lake.read_table(spark, lake_dir, "chargebacks"))
    return load_new_facts(staged, rejected, out_dir or new_run_dir(spark, "chargeback-facts"), "fct_chargebacks",
                          schemas.CHARGEBACK_FACTS, "chargeback_id")


def load_alert_facts(spark: SparkSession, lake_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the delivered events and load their alerts into the table that analysts review."""
    decoded = scoring.decode_events(lake.read_table(spark, lake_dir, "stream_batches"))
    staged, rejected = warehouse.stage_alerts(scoring.decision_records(decoded, lake.read_table(spark, lake_dir, "merchants")))
    return load_new_facts(staged, rejected, out_dir or new_run_dir(spark, "alert-facts"), "fct_fraud_alerts",
                          schemas.ALERT_FACTS, "transaction_id")


# ---- expected-result SQL (DuckDB dialect) for the tests ---------------------------------------
# Decimal staging rounds the double's shortest decimal text half up, as Spark's cast does.

def _text_fits() -> str:
    from payrisk.rules import WAREHOUSE
    return " AND ".join(f"(s.{c} IS NULL OR length(s.{c}) <= {n})" for c, n in WAREHOUSE.text_limits)


STAGED_CTES = SILVER_CTES + """,
typed AS (
  SELECT s.*, TRY_CAST(CAST(s.amount_usd AS VARCHAR) AS DECIMAL(12,2)) AS amt_dec,
    TRY_CAST(CAST(s.fraud_score AS VARCHAR) AS DECIMAL(5,4)) AS score_dec
  FROM silver s),
staged AS (
  SELECT s.transaction_id, s.transaction_ts, s.transaction_date, s.merchant_id, s.card_token,
    s.amt_dec AS amount_usd, s.currency_code, s.transaction_type, s.channel, s.country_code,
    s.score_dec AS fraud_score, s.fraud_decision, s.is_fraudulent, s.processing_latency_ms
  FROM typed s
  WHERE (s.amount_usd IS NULL OR (NOT isnan(s.amount_usd) AND s.amt_dec IS NOT NULL))
    AND (s.fraud_score IS NULL OR (NOT isnan(s.fraud_score) AND s.score_dec IS NOT NULL))
    AND """ + _text_fits() + """),
cb_ids AS (SELECT DISTINCT transaction_id FROM chargebacks),
facts AS (
  SELECT st.* EXCLUDE (is_fraudulent),
    CASE WHEN c.transaction_id IS NOT NULL THEN true ELSE st.is_fraudulent END AS is_fraudulent,
    c.transaction_id IS NOT NULL AS chargeback_flag
  FROM staged st LEFT JOIN cb_ids c ON st.transaction_id = c.transaction_id)
"""

STAGED_TRANSACTIONS_SQL = "WITH " + STAGED_CTES + "SELECT * FROM staged"

FLAGGED_FACTS_SQL = "WITH " + STAGED_CTES + """
SELECT transaction_id, chargeback_flag, is_fraudulent FROM facts"""

FACT_TABLE_SQL = "WITH " + STAGED_CTES + "SELECT * FROM facts"

FRAUD_OVERVIEW_CTES = STAGED_CTES + """,
mv_fraud_overview AS (
  SELECT f.transaction_date, m.category_name, m.risk_tier, f.channel,
    count(*) AS total_transactions, CAST(sum(f.amount_usd) AS DOUBLE) AS total_volume,
    count(*) FILTER (WHERE f.fraud_score > 0.7) AS high_risk_count,
    avg(CAST(f.fraud_score AS DOUBLE)) AS avg_fraud_score,
    coalesce(CAST(sum(f.amount_usd) FILTER (WHERE f.chargeback_flag) AS DOUBLE), 0) AS chargeback_volume,
    count(*) FILTER (WHERE f.chargeback_flag) / count(*) AS chargeback_rate
  FROM facts f JOIN merchants m ON f.merchant_id = m.merchant_id
  WHERE f.transaction_date >= DATE '2024-06-30' - 90
  GROUP BY ALL)
"""

CHARGEBACK_TRENDS_CTES = STAGED_CTES + """,
cb_once AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY chargeback_id ORDER BY received_at) AS rn
    FROM chargebacks) WHERE rn = 1),
mv_chargeback_trends AS (
  SELECT f.transaction_date, f.country_code, c.reason_code,
    count(DISTINCT c.chargeback_id) AS chargeback_count, sum(c.amount_usd) AS chargeback_amount,
    avg(c.days_to_file) AS avg_days_to_file,
    quantile_cont(c.days_to_file, 0.5) AS median_days_to_file
  FROM cb_once c JOIN facts f ON c.transaction_id = f.transaction_id
  WHERE f.transaction_date >= DATE '2024-06-30' - 180
  GROUP BY ALL)
"""

DAILY_KPIS_CTES = STAGED_CTES + """,
mv_daily_kpis AS (
  SELECT transaction_date, count(*) AS total_transactions,
    CAST(sum(amount_usd) AS DOUBLE) AS total_volume,
    count(*) FILTER (WHERE is_fraudulent) AS fraud_count,
    count(*) FILTER (WHERE is_fraudulent) / count(*) AS fraud_rate,
    count(*) FILTER (WHERE is_fraudulent AND fraud_decision IN ('held', 'declined'))
      / nullif(count(*) FILTER (WHERE is_fraudulent), 0) AS detection_rate,
    avg(processing_latency_ms) AS avg_latency_ms
  FROM facts WHERE transaction_date >= DATE '2024-06-30' - 90
  GROUP BY transaction_date)
"""

FRAUD_OVERVIEW_SQL = "WITH " + FRAUD_OVERVIEW_CTES + "SELECT * FROM mv_fraud_overview"
CHARGEBACK_TRENDS_SQL = "WITH " + CHARGEBACK_TRENDS_CTES + "SELECT * FROM mv_chargeback_trends"
DAILY_KPIS_SQL = "WITH " + DAILY_KPIS_CTES + "SELECT * FROM mv_daily_kpis"

VISIBLE_ROWS_SQL = "WITH " + STAGED_CTES + r""",
g AS (SELECT user_name, lower(regexp_replace(role, '^\s+|\s+$', '', 'g')) AS role, country_code
      FROM access_grants),
users AS (SELECT user_name, bool_or(role = 'analyst') AS analyst FROM g GROUP BY user_name),
mgr AS (
  SELECT g.user_name, count(*) AS n
  FROM (SELECT DISTINCT user_name, country_code FROM g
        WHERE role = 'regional_manager' AND country_code IS NOT NULL) g
  JOIN facts f ON f.country_code = g.country_code GROUP BY g.user_name)
SELECT u.user_name, CAST(CASE WHEN u.analyst THEN (SELECT count(*) FROM facts)
  ELSE coalesce(m.n, 0) END AS BIGINT) AS visible_rows
FROM users u LEFT JOIN mgr m ON u.user_name = m.user_name"""
