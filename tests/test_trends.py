"""Reports over time against exact or exhaustive computations. All records here are made up for the tests."""

import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import golden_log, record, write_tables
from topwatch.operators import history, kpis, offsets, records, trends
from topwatch.plans import batch, runs


def test_gaps_between_and_within_ranges(spark, monkeypatch):
    monkeypatch.setattr(offsets, "GAP_RANGE", 10)
    at = lambda n: datetime.datetime(2025, 6, 1, 0, n)
    present = [3, 4, 7, 7, 19, 20, 45]
    log = spark.createDataFrame([("t", 0, n, at(n), "") for n in present] + [("t", 1, 5, at(5), "")], "topic string, partition int, offset long, log_ts timestamp, value string")
    found = sorted((r.first_missing, r.last_missing, r.missing, r.before_ts, r.after_ts) for r in offsets.offset_gaps(log).collect())
    assert found == [(5, 6, 2, at(4), at(7)), (8, 18, 11, at(7), at(19)), (21, 44, 24, at(20), at(45))]
    assert offsets.offset_gaps(log.limit(0)).count() == 0


def test_field_profile_by_hand(spark, scratch):
    at = datetime.datetime(2025, 6, 1)
    values = ['{"a":"1","b":2}', '{"b":2.5,"a":null}', '{"a":"x","c":{"d":[1]},"e":[],"f":true}', '{"a":1} x', "[]", "{}", None]
    folder = write_tables(spark, scratch, [("t", 0, i, at, v) for i, v in enumerate(values)])
    found = {(r.field, r.value_type): r.records for r in batch.log_field_profile(spark, folder).collect()}
    assert found == {("a", "string"): 2, ("a", "null"): 1, ("b", "number"): 2, ("c", "object"): 1, ("e", "array"): 1, ("f", "boolean"): 1}


def cheapest_cuts(values, shortest):
    """Tries every set of cuts."""
    n = len(values)
    penalty = np.log(n) * np.mean(np.diff(values) ** 2)
    options = []
    for k in range(n // shortest if n >= 2 * shortest else 1):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:], strict=False)) or not cuts:
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(edges, edges[1:], strict=False))
                options.append((round(cost, 6), len(cuts)))
    return min(options)


@pytest.mark.parametrize("seed", range(12))
def test_series_are_cut_at_the_least_cost(seed):
    rng = np.random.default_rng(seed)
    levels = rng.integers(0, 4, size=3) * rng.choice([0, 1, 8])
    values = np.repeat(levels, rng.integers(2, 7, size=3)).astype(float)
    values += (seed % 3) * rng.normal(size=len(values))
    starts = trends.cut_series(values, 3)
    edges = [*starts, len(values)]
    penalty = np.log(len(values)) * np.mean(np.diff(values) ** 2)
    cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(edges, edges[1:], strict=False))
    assert (round(cost, 6), len(starts) - 1) == cheapest_cuts(values, 3)


def test_a_lasting_change_of_latency_is_found(spark):
    rows = [("p", f"2025060{1 + h // 24}", f"{h % 24:02}", 1, 100 + h % 3 + (400 if h >= 60 else 0)) for h in range(120)]
    facts = spark.createDataFrame([*rows, ("p", "20250601", "00", 0, 0), ("q", "20250601", "05", 1, 7)], "province string, day string, hour string, success long, cost_ms long")
    found = {(r.province, r.from_day, r.from_hour): (r.to_day, r.to_hour, r.hours, round(r.mean_ms), r.change_ms) for r in trends.latency_shifts(facts).collect()}
    assert found[("p", "20250601", "00")] == ("20250603", "11", 60, 101, None)
    assert found[("p", "20250603", "12")][:4] == ("20250605", "23", 60, 501)
    assert found[("p", "20250603", "12")][4] == pytest.approx(400)
    assert found[("q", "20250601", "05")] == ("20250601", "05", 1, 7, None) and len(found) == 3


def test_period_report_is_near_the_exact_figures(spark, sf_small):
    log = batch.Tables(spark, sf_small).recharge_log()
    facts = records.classify(log, also=("userId",)).where("outcome = 'fact' AND success = 1").select(*records.POSITION, "day", "userId", "cost_ms").distinct().toPandas()
    day = lambda text: datetime.datetime.strptime(text, "%Y%m%d")
    found = runs.period_report(spark, sf_small).collect()
    assert len(found) == 3 * facts.day.nunique()
    for r in found:
        rows = facts[[0 <= (day(r.day) - day(d)).days < r.period_days for d in facts.day]]
        assert r.orders == len(rows)
        assert abs(r.customers - rows.userId.nunique()) <= max(1, 0.03 * rows.userId.nunique())
        ordered = np.sort(rows.cost_ms.to_numpy())
        for q, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            low, high = np.searchsorted(ordered, value) + 1, np.searchsorted(ordered, value, side="right")
            slack = max(1, len(rows) / 1000)
            assert low <= q * len(rows) + slack and high >= q * len(rows) - slack


def test_versions_by_hand(spark, scratch):
    """The made-up records of one hour, then one logged exactly at a full hour, which waits for the next report."""
    log = [*golden_log(), ("recharge", 0, 7, datetime.datetime(2017, 4, 12, 2), record())]
    versions = runs.kpi_daily_versions(spark, write_tables(spark, scratch, log))
    at = lambda hour: datetime.datetime(2017, 4, 12, hour)
    rows = sorted((r.day, r.valid_from, r.valid_to, r.total) for r in versions.collect())
    assert rows == [("20170412", at(1), at(3), 5), ("20170412", at(3), None, 6), ("20170413", at(1), None, 1)]
    seen = lambda hour: {r.day: r.total for r in history.kpi_daily_at(versions, at(hour)).collect()}
    assert (seen(0), seen(2), seen(3)) == ({}, {"20170412": 5, "20170413": 1}, {"20170412": 6, "20170413": 1})
    daily = kpis.kpi_daily(batch.recharge_facts(spark, scratch))
    latest = versions.where(F.col("valid_to").isNull()).select(*daily.columns)
    assert {tuple(r) for r in latest.collect()} == {tuple(r) for r in daily.collect()}
