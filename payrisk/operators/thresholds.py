"""Stop scores for each channel and merchant tier, chosen together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.rules import DASHBOARD, SCORING

STEPS = 100


def score_level(score: Column) -> Column:
    """How many of the thresholds 0.00, 0.01, ..., 1.00 a score is above; NaN is above all."""
    step = F.greatest(F.lit(0), F.least(F.lit(STEPS), F.floor(score * STEPS))).cast("int")
    return F.when(F.isnan(score), STEPS + 1).otherwise(step + (score > step / STEPS).cast("int"))


def score_histogram(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Frauds and good payments of each channel and merchant tier by ``level`` of their stored score.

    Merchants that are unknown or have no tier count as medium.
    """
    tiers = merchants.select("merchant_id", F.col("risk_tier").alias("merchant_tier"))
    scored = silver.filter("fraud_score is not null and is_fraudulent is not null").join(tiers, "merchant_id", "left")
    return scored.groupBy("channel", F.coalesce("merchant_tier", F.lit(SCORING.default_tier)).alias("merchant_tier"),
                          score_level(F.col("fraud_score")).alias("level")).agg(
        F.count_if("is_fraudulent").alias("fraud"), F.count_if(~F.col("is_fraudulent")).alias("good"))


def choose_thresholds(fraud: np.ndarray, good: np.ndarray, target: float, tolerance: float = 0.01) -> list[int]:
    """For each group, the threshold to stop at.

    ``fraud[g, k]`` and ``good[g, k]`` are the payments of group g that threshold k stops. Together the chosen
    ones stop at least ``target`` frauds, and good payments at most ``tolerance`` above the fewest possible. If
    no choice reaches the target, all are 0.

    Groups are added one at a time. Of the choices so far that stop about as many good payments, only the one
    that stops most fraud can be part of the answer; "about" is so narrow that all groups together stay within
    the tolerance.
    """
    width = np.log1p(0.9 * tolerance / max(1, len(fraud)))
    caught, refused, history = np.zeros(1, np.int64), np.zeros(1, np.int64), []
    for f, g in zip(fraud, good, strict=True):
        total_f, total_g = (caught[:, None] + f).ravel(), (refused[:, None] + g).ravel()
        cost = np.floor(np.log1p(total_g) / width)
        order = np.lexsort((total_g, -total_f, cost))  # in each band of cost, most fraud first
        best = np.maximum.accumulate(total_f[order])
        order = order[np.r_[True, best[1:] > best[:-1]]]
        history.append((order // len(f), order % len(f)))
        caught, refused = total_f[order], total_g[order]
    enough = np.flatnonzero(caught >= target)
    if not len(enough):
        return [0] * len(fraud)
    at, chosen = enough[np.argmin(refused[enough])], []
    for parents, thresholds in reversed(history):
        chosen.append(int(thresholds[at]))
        at = parents[at]
    return chosen[::-1]


def approval_thresholds(histogram: DataFrame, detection_target: float = DASHBOARD.detection_target) -> DataFrame:
    """The stop score of each channel and merchant tier, with what it stops.

    Together they stop the targeted share of fraud while refusing as few good payments as possible. The
    histogram has at most 102 rows for each channel and tier, whatever the number of payments.
    """
    groups: dict[tuple, np.ndarray] = {}
    for row in histogram.orderBy("channel", "merchant_tier").collect():
        groups.setdefault((row["channel"], row["merchant_tier"]), np.zeros((2, STEPS + 2), np.int64))[:, row["level"]] = row["fraud"], row["good"]
    schema = "channel string, merchant_tier string, threshold double, fraud_count long, good_count long, fraud_stopped long, good_stopped long"
    if not groups:
        return histogram.sparkSession.createDataFrame([], schema)
    counts = np.stack(list(groups.values()))
    stopped = counts[:, :, ::-1].cumsum(axis=2)[:, :, ::-1][:, :, 1:]  # at threshold k all levels above k
    totals = counts.sum(axis=2)
    target = round(detection_target * int(totals[:, 0].sum()), 6)
    chosen = choose_thresholds(stopped[:, 0], stopped[:, 1], target)
    return histogram.sparkSession.createDataFrame(
        [(*group, k / STEPS, *map(int, totals[g]), *map(int, stopped[g, :, k])) for g, (group, k) in enumerate(zip(groups, chosen, strict=True))], schema)
