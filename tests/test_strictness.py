"""Inputs that look nearly right. All texts here are made up for the tests."""

import datetime
import decimal
import time

import pytest
from pyspark.sql import functions as F

from topwatch.functions import exact_amount, int_text, number_text, ts17_is_valid
from topwatch.operators import kpis, store
from topwatch.operators.records import decode
from topwatch.plans import storage
from topwatch.streaming import jobs


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "x string").select(column(F.col("x"))).first()[0]


@pytest.mark.parametrize(
    "text", ['{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "{'a':1}", '{"a":NaN}', "null", "[]", "", '{"a":1',
     '{"a":1}] x', '{"a":1}]', '{"a":1},{"end of record":"1"}]', '{"a":1},{"end of record":"1"}', "{},", "{}]["]
)
def test_only_one_json_object_is_a_record(spark, text):
    assert not decode(spark.createDataFrame([(text,)], "value string")).first()["parse_ok"]


@pytest.mark.parametrize("number", ["12345678901234.5678", "1.50", "1e3", "1E-2", "-0.10", "1000", "0.12345678901234567890", "12345678901234567890"])
def test_numbers_keep_their_digits(spark, number):
    """The same name inside a string or a nested object is not taken for the field."""
    text = f'{{"ext": {{"chargefee": 7.5}}, "note": "\\"chargefee\\": 8.5", "chargefee" : {number}}}'
    row = decode(spark.createDataFrame([(text,)], "value string")).select("parse_ok", "chargefee", exact_amount(F.col("chargefee")).alias("fee")).first()
    exact = decimal.Decimal(number).quantize(decimal.Decimal("0.0001"), decimal.ROUND_HALF_UP)
    assert row.parse_ok and row.chargefee == number
    assert row.fee == (exact if abs(exact) < 10**14 else None)


def test_a_quoted_fee_stays_as_it_is(spark):
    text = '{"chargefee":"2.50","ext":{"chargefee":2.5000}}'
    assert decode(spark.createDataFrame([(text,)], "value string")).first()["chargefee"] == "2.50"


def test_a_line_break_after_digits_is_not_accepted(spark):
    assert not one(spark, "20170412030019000\n", lambda x: ts17_is_valid(x, whole=True))
    assert one(spark, "1000\n", exact_amount) is None
    assert not one(spark, "7\n", lambda x: int_text(x)[1])


@pytest.mark.parametrize("text", ["NaN", "Infinity", "5d", "0x1p3", "x"])
def test_stored_text_that_is_no_numeral_is_null(spark, text):
    assert one(spark, text, number_text) is None
    kept = store.stored_values(spark.createDataFrame([("A-1", "total", text, None)], "key string, field string, value string, expire_at timestamp"))
    assert kept.first()["value"] is None


def test_a_batch_looks_up_the_version_before_it(spark, scratch, monkeypatch):
    paths = [storage.write_snapshot(spark.range(1), f"{scratch}/t", version) for version in (0, 1, 2)]
    assert storage.latest_path_below(spark, f"{scratch}/t", 9).endswith(paths[2])
    looked_up, find = [], storage.complete_versions
    monkeypatch.setattr(storage, "complete_versions", lambda *a: looked_up.append(a[2:]) or find(*a))
    assert storage.latest_path_below(spark, f"{scratch}/t", 3).endswith(paths[2])
    assert looked_up == [("000000000002",)]
    assert storage.latest_path_below(spark, f"{scratch}/t", 0) is None


def test_a_job_deletes_only_old_versions_that_it_wrote(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "KEPT_VERSIONS", 2)
    storage.write_snapshot(spark.range(1), f"{scratch}/t", 0)
    save = storage.snapshot_writer(spark, f"{scratch}/t")
    for version in range(1, 6):
        save(spark.range(version), version)
    assert list(storage.complete_versions(spark, f"{scratch}/t")) == [0, 4, 5]
    assert storage.read_latest(spark, f"{scratch}/t").count() == 5


def test_the_newest_complete_attempt_of_a_version_counts(spark, scratch):
    storage.write_snapshot(spark.range(1), f"{scratch}/t", 7, "b")
    time.sleep(0.05)
    storage.write_snapshot(spark.range(2), f"{scratch}/t", 7, "a")
    assert storage.read_latest(spark, f"{scratch}/t").count() == 2


def test_monitor_without_new_records_keeps_the_store(spark, scratch):
    log = "topic string, partition int, offset bigint, log_ts timestamp, value string"
    now = datetime.datetime(2025, 6, 1)
    spark.createDataFrame([("t", 0, 5, now, "{}")], log).coalesce(1).write.parquet(f"{scratch}/log")
    ledger = spark.createDataFrame([("t", 0, 6, "g")], "topicName string, partitionId int, offset bigint, groupId string")
    dim = spark.createDataFrame([("100", "x")], "province_code string, province_name string")
    stored = spark.createDataFrame(
        [("A-20250601", "total", "3", None), ("TOPUP-20250601", None, "9", None)],
        "key string, field string, value string, expire_at timestamp",
    )
    result = jobs.realtime_kpi_monitor(spark, f"{scratch}/log", ledger, dim, stored, f"{scratch}/run", "g")
    assert [tuple(r) for r in result.collect()] == [("A-20250601", "total", 3.0)]


def test_success_rate_and_percentiles(spark):
    facts = spark.createDataFrame(
        [("d", "h", "p", 1, 10), ("d", "h", "p", 0, 0), ("d", "h", "q", 1, 30), ("d", "h", "r", 1, 20), ("d", "h", "r", 0, 0)],
        "day string, hour string, province string, success bigint, cost_ms bigint",
    )
    rates = {r.province: (r.total, r.success, r.success_rate, r.failure_rank) for r in kpis.kpi_success_rate(facts).collect()}
    assert rates == {"p": (2, 1, 0.5, 1), "r": (2, 1, 0.5, 1), "q": (1, 1, 1.0, 3)}
    assert [tuple(r) for r in kpis.latency_percentiles(facts).collect()] == [("d", "h", 20, 30, 30)]
