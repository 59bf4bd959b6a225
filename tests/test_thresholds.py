"""Stop scores chosen together for all channels and merchant tiers."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.operators import thresholds
from payrisk.plans import feature_jobs
from payrisk.plans.silver_jobs import load_silver


def test_choice_is_as_good_as_trying_all():
    rng = np.random.default_rng(1)
    for scale in (3, 50, 100_000):
        for _ in range(20):
            fraud, good = (np.sort(rng.integers(0, scale, (4, 6)), axis=1)[:, ::-1] for _ in range(2))
            target = 0.85 * fraud[:, 0].sum()
            sums = [(sum(fraud[g, k] for g, k in enumerate(ks)), sum(good[g, k] for g, k in enumerate(ks)))
                    for ks in itertools.product(range(6), repeat=4)]
            least = min(g for f, g in sums if f >= target)
            chosen = thresholds.choose_thresholds(fraud, good, target)
            assert sum(fraud[g, k] for g, k in enumerate(chosen)) >= target
            assert sum(good[g, k] for g, k in enumerate(chosen)) <= 1.01 * least
            assert thresholds.choose_thresholds(fraud, good, fraud[:, 0].sum() + 1) == [0] * 4


def test_levels_count_the_thresholds_below_a_score(spark):
    scores = [-1.0, 0.0, 1e-9, 1.0, 1.5, float("nan")] + [x for k in range(101) for x in (k / 100, np.nextafter(k / 100, 2), np.nextafter(k / 100, -1))]
    rows = spark.createDataFrame([(float(s),) for s in scores], "s double").select("s", thresholds.score_level(F.col("s")).alias("level")).collect()
    assert [r["level"] for r in rows] == [101 if s != s else sum(s > k / 100 for k in range(101)) for s in scores]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_counts_follow_from_the_thresholds(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    rows = feature_jobs.approval_thresholds(spark, lake_dir).collect()
    known = load_silver(spark, lake_dir).filter("fraud_score is not null and is_fraudulent is not null")
    by_channel = {}
    for r in rows:
        by_channel.setdefault(r["channel"], []).append(r)
    for r in known.groupBy("channel").agg(F.count_if("is_fraudulent").alias("fraud"), F.count("*").alias("n")).collect():
        mine = by_channel.pop(r["channel"])
        assert (sum(m["fraud_count"] for m in mine), sum(m["fraud_count"] + m["good_count"] for m in mine)) == (r["fraud"], r["n"])
    assert not by_channel
    assert sum(r["fraud_stopped"] for r in rows) >= 0.85 * sum(r["fraud_count"] for r in rows) or {r["threshold"] for r in rows} == {0.0}
    assert sum(r["good_stopped"] for r in rows) < sum(r["good_count"] for r in rows)
