"""Streams end equal to the batch result, whatever the batch split, and a
stopped stream resumes from its checkpoint without loss or double counting."""

import datetime
import os
import pathlib

import pytest
from pyspark.sql import functions as F

from tests.builders import LOG_SCHEMA, record
from tests.oracle import as_bag, assert_same_rows
from topwatch.operators import dimensions, kpis, records, trends_sql
from topwatch.plans import storage
from topwatch.sources import log_stream
from topwatch.streaming import jobs
from topwatch.streaming.common import day_upserter, newest_days, read_days, run_to_end


def bag(df):
    return as_bag(df.columns, [tuple(r) for r in df.collect()], sorted(df.columns))


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory, odd_dir):
    """The odd log split into six files by arrival time, plus its batch form."""
    log = spark.read.parquet(f"{odd_dir}/recharge_log.parquet")
    folder = str(tmp_path_factory.mktemp("landing"))
    bounds = log.select(F.percentile_approx("log_ts", [i / 6 for i in range(1, 6)]).alias("q")).first()["q"]
    edges = [None, *bounds, None]
    parts = []
    for i in range(6):
        part = log
        if edges[i] is not None:
            part = part.where(F.col("log_ts") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col("log_ts") <= F.lit(edges[i + 1]))
        path = os.path.join(folder, f"part-{i}")
        part.coalesce(1).write.parquet(path)
        parts.append(path)
    return {"log": log, "parts": parts, "dim": spark.read.parquet(f"{odd_dir}/province_dim.parquet")}


def stage(spark, landing, folder, upto):
    """Copy the first ``upto`` parts into a landing folder, one file per part."""
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(landing["parts"][:upto]):
        target = os.path.join(folder, f"log-{i}.parquet")
        if not os.path.exists(target):
            src = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
            with open(os.path.join(path, src), "rb") as a, open(target, "wb") as b:
                b.write(a.read())
    return folder


def test_stream_kpis_equal_batch_after_restart(spark, landing, tmp_path):
    inbox = stage(spark, landing, str(tmp_path / "inbox"), 3)
    run = str(tmp_path / "run")
    run_to_end(jobs.start_stream_kpis(spark, log_stream(spark, inbox, max_files_per_trigger=1), landing["dim"], run))
    stage(spark, landing, inbox, 6)
    run_to_end(jobs.start_stream_kpis(spark, log_stream(spark, inbox, max_files_per_trigger=1), landing["dim"], run))
    streamed = read_days(spark, f"{run}/kpis").select(*jobs.FAMILY_KEYS, "total", "success", "money", "cost_ms")
    expected = kpis.kpi_families(dimensions.label_provinces(records.recharge_facts(landing["log"]), landing["dim"]))
    expected = expected.withColumn("money", F.col("money").cast("double"))
    assert bag(streamed) == bag(expected)
    assert len(storage.complete_versions(spark, f"{run}/kpis")) == 6


def test_fact_table_equals_batch_after_restart(spark, landing, tmp_path):
    inbox = stage(spark, landing, str(tmp_path / "inbox"), 2)
    run = str(tmp_path / "run")
    run_to_end(jobs.start_facts_stream_write(log_stream(spark, inbox, max_files_per_trigger=2), run))
    stage(spark, landing, inbox, 6)
    run_to_end(jobs.start_facts_stream_write(log_stream(spark, inbox, max_files_per_trigger=2), run))
    assert bag(jobs.read_fact_table(spark, run)) == bag(records.recharge_facts(landing["log"]))
    assert bag(jobs.read_quarantine(spark, run)) == bag(records.recharge_rejects(landing["log"]))


def test_late_rows_and_ingest_equal_batch(spark, landing, tmp_path):
    inbox = stage(spark, landing, str(tmp_path / "inbox"), 6)
    run = str(tmp_path / "late")
    run_to_end(jobs.start_late_rows(spark, log_stream(spark, inbox, max_files_per_trigger=1), run))
    streamed = read_days(spark, f"{run}/minutes").select("day", "hour", "minute", "success", "money")
    assert bag(streamed) == bag(kpis.kpi_minute(records.recharge_facts(landing["log"])))
    ingest = str(tmp_path / "ingest")
    run_to_end(jobs.start_log_ingest(log_stream(spark, inbox, max_files_per_trigger=1), ingest))
    raw = jobs.read_raw_table(spark, ingest)
    subscribed = landing["log"].where(F.col("topic").isin("topup.notify", "topup.gateway")).distinct()
    assert bag(raw) == bag(subscribed.select(*raw.columns))


def test_counters_added_once_across_restart(spark, landing, tmp_path, odd_dir):
    stored = spark.read.parquet(f"{odd_dir}/kpi_store.parquet")
    inbox = stage(spark, landing, str(tmp_path / "inbox"), 4)
    run = str(tmp_path / "run")
    for upto in (4, 6):
        stage(spark, landing, inbox, upto)
        run_to_end(jobs.start_daily_success_counter(spark, log_stream(spark, inbox, max_files_per_trigger=1), stored, run))
    streamed = storage.read_latest(spark, f"{run}/counters")
    whole = jobs.daily_success_counter_job(spark, os.path.join(odd_dir, "recharge_log.parquet"), stored)
    assert bag(streamed.select("key", "value")) == bag(whole)


def test_a_batch_rewrites_only_its_days(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "KEPT_VERSIONS", 1)
    root, schema = str(tmp_path / "t"), "day string, hour string, n long"
    batches = [[("d1", "00", 1), ("d2", "00", 1)], [("d2", "00", 2), ("d2", "01", 1)], [("d3", "00", 1)], [("d2", "01", 5)]]
    write = day_upserter(spark, root, ["day", "hour"])
    for number, rows in enumerate(batches[:3]):
        write(spark.createDataFrame(rows, schema), number)
    first = newest_days(spark, root)
    write = day_upserter(spark, root, ["day", "hour"])  # as after a restart, which replays the last batch
    write(spark.createDataFrame(batches[2], schema), 2)
    write(spark.createDataFrame(batches[3], schema), 3)
    last = newest_days(spark, root)
    assert [day for day in last if last[day] == first[day]] == ["d1"]
    assert {tuple(r) for r in read_days(spark, root).collect()} == {("d1", "00", 1), ("d2", "00", 2), ("d2", "01", 5), ("d3", "00", 1)}


def test_monitor_in_batches_with_a_restart_equals_one_run(spark, landing, tmp_path, odd_dir):
    tables = [spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("offset_ledger", "province_dim", "kpi_store")]
    inbox, run = str(tmp_path / "inbox"), str(tmp_path / "run")
    for upto in (3, 6):
        stage(spark, landing, inbox, upto)
        run_to_end(jobs.start_realtime_kpi_monitor(spark, log_stream(spark, inbox, max_files_per_trigger=2), *tables, run))
    whole = jobs.realtime_kpi_monitor(spark, f"{odd_dir}/recharge_log.parquet", *tables, str(tmp_path / "whole"))
    assert bag(storage.read_latest(spark, f"{run}/store").select("key", "field", "value")) == bag(whole)
    assert bag(jobs.read_monitor_ledger(spark, run)) == bag(jobs.read_monitor_ledger(spark, str(tmp_path / "whole")))
    assert bag(jobs.read_monitor_quarantine(spark, run)) == bag(jobs.read_monitor_quarantine(spark, str(tmp_path / "whole")))


def test_alerts_do_not_depend_on_the_order_of_batches(spark, landing, tmp_path, odd_dir):
    """The log's parts arrive from the latest to the earliest, with a restart between."""
    run = str(tmp_path / "run")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for upto in (3, 6):
        for i in range(upto - 3, upto):
            source = landing["parts"][5 - i]
            name = next(f for f in os.listdir(source) if f.endswith(".parquet"))
            (inbox / f"log-{i}.parquet").write_bytes((pathlib.Path(source) / name).read_bytes())
        run_to_end(jobs.start_outage_alerts(log_stream(spark, str(inbox), max_files_per_trigger=1), landing["dim"], run))
    assert_same_rows(storage.read_latest(spark, f"{run}/alerts"), odd_dir, trends_sql.OUTAGE_ALERTS_SQL)


def test_an_alert_is_raised_by_records_of_others(spark, tmp_path):
    """A province falls silent; only another one goes on sending."""
    at = lambda minute: datetime.datetime(2025, 6, 1, 10) + datetime.timedelta(minutes=minute)
    dim = spark.createDataFrame([("100", "North"), ("200", "South")], "province_code string, province_name string")
    inbox, run, seen = tmp_path / "inbox", str(tmp_path / "run"), []
    files = [
        [(0, at(0), record()), (1, at(5), record(result="9"))],
        [(2, at(30), record(province="200"))],
        [(3, at(31), record(province="200"))],
        [(4, at(40), record())],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame([("t", 0, *row) for row in rows], LOG_SCHEMA).coalesce(1).write.parquet(str(inbox / f"{i}"))
        run_to_end(jobs.start_outage_alerts(log_stream(spark, f"{inbox}/*"), dim, run))
        seen.append([tuple(r) for r in storage.read_latest(spark, f"{run}/alerts").collect()])
    assert seen == [[], [], [("North", at(30), None, 1)], [("North", at(30), at(40), 1)]]
