"""Idle expiry on the arrival clock, checked against an event-by-event replay."""

from datetime import datetime, timedelta

import pytest

from tests.builders import record, serving_dict, write_tables
from topwatch.operators import expiry, records
from topwatch.plans import batch
from topwatch.streaming import jobs

T0 = datetime(2024, 1, 1)
H48 = timedelta(hours=48)


def one_order_log(arrivals):
    return [
        ("recharge", 0, i, t, record(request="202401010300178760001", notify="20240101030019000"))
        for i, t in enumerate(arrivals)
    ]


@pytest.mark.parametrize(
    "arrivals,as_of,total",
    [
        ([T0], T0, 1),
        ([T0, T0 + H48], T0 + H48, 2),
        ([T0, T0 + H48, T0 + 2 * H48 + timedelta(seconds=1)], T0 + 2 * H48 + timedelta(seconds=1), 1),
        ([T0], T0 + H48, 1),
        ([T0], T0 + H48 + timedelta(seconds=1), None),
    ],
)
def test_idle_sessions(spark, tmp_path, arrivals, as_of, total):
    folder = write_tables(spark, str(tmp_path), one_order_log(arrivals))
    rows = batch.idle_expiry(spark, folder, as_of).collect()
    assert [r["total"] for r in rows] == ([] if total is None else [total])


def test_arrivals_after_as_of_are_ignored(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), one_order_log([T0, T0 + timedelta(hours=1)]))
    rows = batch.idle_expiry(spark, folder, T0 + timedelta(minutes=30)).collect()
    assert [r["total"] for r in rows] == [1]


def replay_store(facts, labels, stored, clock_end):
    """Event-by-event model of the KPI store with 48-hour idle expiry."""
    values, expires, written = {}, {}, {}
    for (key, field), (value, expire_at) in stored.items():
        values[(key, field)] = value
        expires.setdefault(key, expire_at)
    for f in sorted(facts, key=lambda f: f["log_ts"]):
        t = f["log_ts"]
        day = f["day"]
        for prefix in ("A-", "B-", "C-", "D-"):
            key = prefix + day
            if key in written:
                alive = t - written[key] <= H48
            else:
                alive = key in expires and (expires[key] is None or expires[key] > t)
            if not alive:
                for k in [k for k in values if k[0] == key]:
                    del values[k]
            written[key] = t
        s, m, c = f["success"], float(f["money"]), f["cost_ms"]
        hh, mm = f["hour"], f["minute"]
        label = labels.get(f["province_code"], f["province_code"])
        for key, field, v in [
            ("A-", "total", 1), ("A-", "success", s), ("A-", "money", m), ("A-", "cost", c),
            ("B-", "total" + hh, 1), ("B-", "success" + hh, s),
            ("C-", label, s),
            ("D-", "C:" + hh + mm, s), ("D-", "M:" + hh + mm, m),
        ]:
            k = (key + day, field)
            values[k] = (values.get(k) or 0) + v if values.get(k, 0) is not None else None
    out = {}
    for (key, field), v in values.items():
        if key in written:
            live = clock_end - written[key] <= H48
        else:
            live = expires.get(key) is None or expires[key] > clock_end
        if live:
            out[(key, field)] = v
    return out


def test_monitor_matches_replay(spark, tmp_path):
    d = timedelta(hours=1)
    log = [
        ("topup.notify", 0, 10, T0, record(request="202401010300178760001", notify="20240101030019000")),
        ("topup.notify", 0, 11, T0 + d, record(result="9999", request="202401010301178760001", notify=...)),
        ("topup.notify", 0, 12, T0 + 30 * d, record(fee="20", request="202401020300178760001", notify="20240102030019000", province="210")),
        ("topup.notify", 0, 12, T0 + 30 * d, record(fee="20", request="202401020300178760001", notify="20240102030019000", province="210")),
        ("topup.notify", 1, 5, T0 + 60 * d, record(fee="7", request="202401010300178760001", notify="20240101030019000", province="211")),
        ("topup.notify", 1, 6, T0 + 61 * d, "{bad"),
        ("topup.notify", 1, 7, T0 + 100 * d, record(fee="3", request="202401030300178760001", notify="20240103030019000")),
        ("topup.notify", 1, 3, T0, record(fee="999", request="202401030300178760001", notify="20240103030019000")),
        ("topup.gateway", 0, 1, T0 + 101 * d, record(service="payNotifyReq")),
    ]
    ledger = [("topup.notify", 1, 5, "kpi-monitor-000"), ("topup.notify", 0, 99, "other-group")]
    store = [
        ("A-20240101", "total", "100", T0 + 70 * d),
        ("A-20240103", "total", "5", T0 + 99 * d),
        ("C-20231231", "North", "4", T0 + 200 * d),
        ("C-20231230", "North", "4", T0 + 100 * d),
        ("D-20240103", "C:0300", "oops", T0 + 150 * d),
        ("TOPUP-20240101", None, "9", None),
    ]
    folder = write_tables(spark, str(tmp_path / "tables"), log, ledger_rows=ledger, store_rows=store)
    result = serving_dict(
        jobs.realtime_kpi_monitor(
            spark,
            f"{folder}/recharge_log.parquet",
            spark.read.parquet(f"{folder}/offset_ledger.parquet"),
            spark.read.parquet(f"{folder}/province_dim.parquet"),
            spark.read.parquet(f"{folder}/kpi_store.parquet"),
            folder=str(tmp_path / "run"),
        )
    )
    selected = [r for r in log if not (r[0] == "topup.notify" and r[1] == 1 and r[2] < 5)]
    facts_df = records.recharge_facts(spark.createDataFrame(selected, "topic string, partition int, offset bigint, log_ts timestamp, value string"))
    facts = [r.asDict() for r in facts_df.collect()]
    labels = {"100": "North", "200": "South", "210": "East", "211": "East"}
    stored = {(k, f): (float(v) if v.replace(".", "").isdigit() else None, e) for k, f, v, e in store if f is not None}
    expected = replay_store(facts, labels, stored, max(r[3] for r in selected))
    assert result.keys() == expected.keys()
    for k, v in expected.items():
        assert (result[k] is None and v is None) or result[k] == pytest.approx(v), k


def test_hour_summaries_never_split_a_session(spark):
    late = T0 + timedelta(minutes=59) + H48
    rows = [
        ("d", 0, T0, T0 + timedelta(minutes=59)),
        ("d", 48, late, late),
        ("d", 97, late + H48 + timedelta(milliseconds=1), late + H48 + timedelta(minutes=1)),
    ]
    df = spark.createDataFrame(rows, "day string, hour_bucket bigint, first_ts timestamp, last_ts timestamp")
    sessions = {r["hour_bucket"]: r["session"] for r in expiry.day_sessions(df).collect()}
    assert sessions == {0: 0, 48: 0, 97: 1}
