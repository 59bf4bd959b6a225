"""Data-quality checks compiled into one aggregate per table.

Each check contributes a few aggregate expressions and a result expression over them; a
suite runs all checks of a table in a single pass (one ``agg``), then turns the single row
into one report row per check. Report columns: name, passed, severity, details,
actual_value, threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk import schemas
from payrisk.rules import CHANNELS, DECISIONS

CRITICAL, WARNING = "critical", "warning"


@dataclass(frozen=True)
class Check:
    """A compiled check: aggregates over the table and a result built from them."""

    name: str
    aggregates: Callable[[str], list]          # prefix -> [aggregate Column aliased prefix_*]
    result: Callable[[str], Column]            # prefix -> struct(report columns)
    # Optional reduction applied to the table before the aggregates (its own small job):
    # distinct-value checks first group by the column, so no row is expanded per check.
    prepare: Callable[[DataFrame], DataFrame] | None = None
    meta: dict = field(default_factory=dict)


def _report(name: str, passed: Column, severity: Column | str, details: Column,
            actual: Column, threshold: Column | float) -> Column:
    sev = F.lit(severity) if isinstance(severity, str) else severity
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.struct(F.lit(name).alias("name"), passed.alias("passed"), sev.alias("severity"),
                    details.alias("details"), actual.cast("double").alias("actual_value"),
                    thr.cast("double").alias("threshold"))


def _c(prefix: str, name: str) -> Column:
    return F.col(f"{prefix}_{name}")


def row_count(table: str, minimum: int = 1) -> Check:
    """At least ``minimum`` rows; critical."""
    name = f"{table}_row_count"
    return Check(
        name,
        lambda p: [F.count(F.lit(1)).alias(f"{p}_n")],
        lambda p: _report(name, _c(p, "n") >= minimum, CRITICAL,
                          F.format_string("%d rows, minimum %d", _c(p, "n"), F.lit(minimum)),
                          _c(p, "n"), float(minimum)))


def null_rate(table: str, column: str, max_rate: float = 0.01) -> Check:
    """Share of null values at most ``max_rate`` (NaN is not null). Critical when the limit is
    below 0.05, else a warning; an empty table fails as critical with value and limit 0."""
    name = f"{table}_{column}_nulls"
    severity = CRITICAL if max_rate < 0.05 else WARNING

    def result(p):
        n, nulls = _c(p, "n"), _c(p, "nulls")
        rate = F.try_divide(nulls.cast("double"), n.cast("double"))
        empty = n == 0
        return _report(
            name,
            F.when(empty, F.lit(False)).otherwise(rate <= max_rate),
            F.when(empty, F.lit(CRITICAL)).otherwise(F.lit(severity)),
            F.when(empty, F.lit("table is empty")).otherwise(
                F.format_string("%d of %d rows null", nulls, n)),
            F.when(empty, F.lit(0.0)).otherwise(rate),
            F.when(empty, F.lit(0.0)).otherwise(F.lit(float(max_rate))))

    return Check(name, lambda p: [F.count(F.lit(1)).alias(f"{p}_n"),
                                  F.count_if(F.col(column).isNull()).alias(f"{p}_nulls")], result)


def value_range(table: str, column: str, lo: float | None = None, hi: float | None = None) -> Check:
    """Non-null values within [lo, hi]; NaN is larger than every number. Warning. Reports the
    largest value (0 when none) against the upper bound (0 when none)."""
    name = f"{table}_{column}_range"

    def result(p):
        mn, mx = _c(p, "min"), _c(p, "max")
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (mn >= F.lit(float(lo)))
        if hi is not None:
            ok = ok & (mx <= F.lit(float(hi)))
        passed = F.when(mx.isNull(), F.lit(True)).otherwise(ok)
        return _report(name, passed, WARNING,
                       F.format_string("min %s, max %s, bounds [%s, %s]", mn.cast("string"),
                                       mx.cast("string"), F.lit(str(lo)), F.lit(str(hi))),
                       F.coalesce(mx.cast("double"), F.lit(0.0)),
                       float(hi) if hi is not None else 0.0)

    return Check(name, lambda p: [F.min(column).alias(f"{p}_min"), F.max(column).alias(f"{p}_max")],
                 result)


def no_duplicates(table: str, key: str) -> Check:
    """Rows minus distinct key values is 0 (all nulls count as one value); critical.

    Computed from a per-key count (one shuffle of the key column only): the number of rows
    minus the number of groups, where null forms one group like any value.
    """
    name = f"{table}_{key}_unique"

    def result(p):
        dupes = F.coalesce(_c(p, "n") - _c(p, "groups"), F.lit(0))
        return _report(name, dupes == 0, CRITICAL,
                       F.format_string("%d repeated key values", dupes), dupes, 0.0)

    return Check(name, lambda p: [F.sum("copies").alias(f"{p}_n"), F.count(F.lit(1)).alias(f"{p}_groups")],
                 result, prepare=lambda df: df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")))


def valid_values(table: str, column: str, allowed: tuple) -> Check:
    """Number of distinct non-null values outside ``allowed`` (exact match) is 0; warning.
    The details name the smallest and largest offending values (bounded, no value list).
    Only offending rows reach the grouping, so the check shuffles almost nothing."""
    name = f"{table}_{column}_valid_values"

    def prepare(df):
        bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        return bad.select(F.col(column).alias("_bad")).distinct()

    def result(p):
        k = _c(p, "bad")
        details = F.when(k == 0, F.lit("all values allowed")).otherwise(
            F.format_string("%d disallowed values, e.g. '%s', '%s'", k, _c(p, "bad_min"), _c(p, "bad_max")))
        return _report(name, k == 0, WARNING, details, k, 0.0)

    return Check(name, lambda p: [F.count(F.lit(1)).alias(f"{p}_bad"), F.min("_bad").alias(f"{p}_bad_min"),
                                  F.max("_bad").alias(f"{p}_bad_max")], result, prepare=prepare)


def freshness(table: str, column: str, max_age_days: int = 2, as_of=None) -> Check:
    """Span of dates covered. Without ``as_of`` the age limit is only reported (passes as a
    warning); with ``as_of`` the newest date must be at most ``max_age_days`` old. A column
    with no dates fails as critical with value and threshold 0."""
    name = f"{table}_freshness"

    def result(p):
        mn, mx = _c(p, "min"), _c(p, "max")
        empty = mx.isNull()
        span = F.datediff(mx, mn)
        passed = F.lit(True) if as_of is None else (
            F.datediff(F.lit(as_of).cast("date"), mx) <= max_age_days)
        return _report(
            name, F.when(empty, F.lit(False)).otherwise(passed),
            F.when(empty, F.lit(CRITICAL)).otherwise(F.lit(WARNING)),
            F.when(empty, F.lit("no dates")).otherwise(
                F.format_string("dates %s to %s", mn.cast("string"), mx.cast("string"))),
            F.when(empty, F.lit(0.0)).otherwise(span.cast("double")),
            F.when(empty, F.lit(0.0)).otherwise(F.lit(float(max_age_days))))

    return Check(name, lambda p: [F.min(column).alias(f"{p}_min"), F.max(column).alias(f"{p}_max")],
                 result)


def run_checks(df: DataFrame, checks: list) -> DataFrame:
    """All checks of one table, one report row per check in the given order.

    Plain checks share a single aggregate pass; checks with a ``prepare`` step (distinct
    counts) aggregate their own reduced input. The results are unioned.
    """
    parts = []
    plain = [(i, c) for i, c in enumerate(checks) if c.prepare is None]
    if plain:
        aggs = [a for i, c in plain for a in c.aggregates(f"c{i}")]
        results = F.array(*[F.struct(F.lit(i).alias("_order"), c.result(f"c{i}").alias("_r")) for i, c in plain])
        parts.append(df.agg(*aggs).select(F.inline(results)))
    for i, c in enumerate(checks):
        if c.prepare is not None:
            one = c.prepare(df).agg(*c.aggregates(f"c{i}"))
            parts.append(one.select(F.lit(i).alias("_order"), c.result(f"c{i}").alias("_r")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.orderBy("_order").select(*[F.col(f"_r.{f.name}").alias(f.name)
                                             for f in schemas.CHECK_RESULT.fields])


SILVER_TABLE = "silver_transactions"


def silver_checks(table: str = SILVER_TABLE) -> list:
    return [
        row_count(table, 1000),
        no_duplicates(table, "transaction_id"),
        null_rate(table, "transaction_id", 0.0),
        null_rate(table, "merchant_id", 0.0),
        null_rate(table, "amount_usd", 0.0),
        null_rate(table, "fraud_score", 0.05),
        value_range(table, "amount_usd", 0.0, 99999.99),
        value_range(table, "fraud_score", 0.0, 1.0),
        valid_values(table, "channel", CHANNELS),
        valid_values(table, "fraud_decision", DECISIONS),
        freshness(table, "transaction_date", 2),
    ]


def silver_quality_suite(silver: DataFrame) -> DataFrame:
    """The eleven checks run on silver before gold is built."""
    return run_checks(silver, silver_checks())


def gold_quality_suite(kpi: DataFrame, merchants: DataFrame) -> DataFrame:
    """The six checks on the gold KPI and merchant tables before the warehouse load."""
    kpi_report = run_checks(kpi, [
        row_count("kpi_daily", 1),
        null_rate("kpi_daily", "fraud_detection_rate", 0.0),
        value_range("kpi_daily", "fraud_detection_rate", 0.0, 1.0),
        value_range("kpi_daily", "false_positive_rate", 0.0, 1.0),
    ])
    merchant_report = run_checks(merchants, [
        row_count("merchant_risk_profiles", 1),
        no_duplicates("merchant_risk_profiles", "merchant_id"),
    ])
    order = ["kpi_daily_row_count", "merchant_risk_profiles_row_count",
             "kpi_daily_fraud_detection_rate_nulls", "kpi_daily_fraud_detection_rate_range",
             "kpi_daily_false_positive_rate_range", "merchant_risk_profiles_merchant_id_unique"]
    rank = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("name"))
    return kpi_report.unionByName(merchant_report).orderBy(rank)


def quality_gate(report: DataFrame) -> DataFrame:
    """Summary of a report; ``halt`` is true when any critical check failed."""
    failed = ~F.col("passed")
    return report.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("passed")).alias("passed_checks"),
        F.count_if(failed).alias("failed_checks"),
        F.count_if(failed & (F.col("severity") == CRITICAL)).alias("critical_failures"),
    ).withColumn("halt", F.col("critical_failures") > 0)


class QualityGateFailed(RuntimeError):
    """Raised to stop a run when a critical check failed."""
