"""Alarms over stored scorer health windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payrisk.rules import DEFAULT_ALARMS


def threshold_alarms(windows: DataFrame, rules=DEFAULT_ALARMS, period_s: int = 300) -> DataFrame:
    """One row per alarm and window that ends a run of at least the rule's number of
    consecutive windows strictly over its limit. A missing window or a null value does not
    breach and breaks the run.

    A window ends such a run exactly when every one of the ``n`` window slots ending at it
    breaches, i.e. the count of breaching windows in the trailing ``n`` slots equals ``n``
    (a range frame over the window start, so gaps count as non-breaching).
    """
    out = None
    for rule in rules:
        value = F.col(rule.metric).cast("double")
        rows = windows.select(
            F.lit(rule.alarm).alias("alarm"), "window_start", value.alias("metric_value"),
            F.lit(float(rule.limit)).alias("limit_value"),
            F.coalesce(value > F.lit(float(rule.limit)), F.lit(False)).alias("_breach"))
        w = Window.partitionBy("alarm").orderBy(F.unix_seconds("window_start")) \
            .rangeBetween(-(rule.windows - 1) * period_s, 0)
        run = rows.withColumn("_run", F.count_if("_breach").over(w))
        fired = run.filter(F.col("_breach") & (F.col("_run") >= rule.windows)) \
            .select("alarm", "window_start", "metric_value", "limit_value")
        out = fired if out is None else out.unionByName(fired)
    return out
