"""Time to detect, cases and patterns of fraud."""

import datetime as dt
from collections import defaultdict

import pytest

from payrisk.operators import investigation
from payrisk.plans import investigation_jobs
from payrisk.plans.warehouse_jobs import facts_from_lake
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_expected_sql(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    assert_same(investigation_jobs.time_to_detect(spark, lake_dir), investigation_jobs.TIME_TO_DETECT_SQL, lake_dir)
    assert_same(investigation_jobs.fraud_patterns(spark, lake_dir), investigation_jobs.FRAUD_PATTERNS_SQL, lake_dir)


def cases_by_hand(frauds):
    """Join each fraud with the one before it of the same card and merchant, if near enough."""
    root = {r["transaction_id"]: r["transaction_id"] for r in frauds}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for key, gap in (("card_token", dt.timedelta(days=30)), ("merchant_id", dt.timedelta(hours=1))):
        last = {}
        for r in sorted(frauds, key=lambda r: r["transaction_ts"]):
            before = last.get(r[key])
            if before and r["transaction_ts"] - before["transaction_ts"] <= gap:
                a, b = sorted((find(before["transaction_id"]), find(r["transaction_id"])))
                root[b] = a
            last[r[key]] = r
    cases = defaultdict(set)
    for x in root:
        cases[find(x)].add(x)
    return cases


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_cases_hold_all_that_links_join(spark, request, which, tmp_path):
    lake_dir = request.getfixturevalue(which)
    got = {r["case_id"]: r for r in investigation_jobs.suspicious_activity_cases(spark, lake_dir, str(tmp_path)).collect()}
    frauds = facts_from_lake(spark, lake_dir).filter("is_fraudulent and card_token != '' and merchant_id != ''").collect()
    want, by_id = cases_by_hand(frauds), {r["transaction_id"]: r for r in frauds}
    assert set(got) == set(want) and max(map(len, want.values())) > 2
    for case, members in want.items():
        rows = [by_id[m] for m in members]
        assert got[case]["transactions"] == len(rows)
        assert (got[case]["cards"], got[case]["merchants"]) == (len({r["card_token"] for r in rows}), len({r["merchant_id"] for r in rows}))
        assert got[case]["amount_usd"] == pytest.approx(float(sum(r["amount_usd"] for r in rows)))
        assert got[case]["first_ts"] == min(r["transaction_ts"] for r in rows)
    stored = defaultdict(set)
    for r in spark.read.parquet(f"{tmp_path}/case_members").collect():
        stored[r["case_id"]].add(r["transaction_id"])
    assert stored == want


def test_gaps_are_inclusive_and_chains_hold(spark):
    """The frauds are made up: one card every 30 days, then once after 30 days and a second."""
    start, day = dt.datetime(2024, 1, 1, 5), dt.timedelta(days=30)
    times = [start, start + day, start + 2 * day, start + 3 * day + dt.timedelta(seconds=1)]
    rows = [(f"t{i}", at, "c", f"m{i}", 1.0) for i, at in enumerate(times)] + [("x", start, "", "m0", 1.0)]
    frauds = spark.createDataFrame(rows, "transaction_id string, transaction_ts timestamp, card_token string, merchant_id string, amount_usd double")
    members = {r["transaction_id"]: r["case_id"] for r in investigation.case_members(frauds).collect()}
    assert members == {"t0": "t0", "t1": "t0", "t2": "t0", "t3": "t3"}
    assert investigation.case_members(frauds.limit(0)).count() == 0
