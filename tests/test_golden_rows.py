"""Hand-checked records: parsing, success rules, buckets, latency and the
serving layout of all four KPI families."""

from datetime import datetime

import pytest

from tests.builders import golden_log, record, serving_dict, write_tables
from topwatch.operators import offsets
from topwatch.plans import batch


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden_log())


def test_serving_rows(spark, golden_dir):
    rows = serving_dict(batch.kv_serving_rows(spark, golden_dir))
    expected = {
        ("A-20170412", "total"): 5, ("A-20170412", "success"): 4,
        ("A-20170412", "money"): 1255.5, ("A-20170412", "cost"): 4824,
        ("A-20170413", "total"): 1, ("A-20170413", "success"): 1,
        ("A-20170413", "money"): 10, ("A-20170413", "cost"): -500,
        ("B-20170412", "total03"): 4, ("B-20170412", "success03"): 3,
        ("B-20170412", "total23"): 1, ("B-20170412", "success23"): 1,
        ("B-20170413", "total00"): 1, ("B-20170413", "success00"): 1,
        ("C-20170412", "North"): 3, ("C-20170412", "South"): 0, ("C-20170412", "999"): 1,
        ("C-20170413", "East"): 1,
        ("D-20170412", "C:0300"): 3, ("D-20170412", "M:0300"): 1055.5,
        ("D-20170412", "C:0301"): 0, ("D-20170412", "M:0301"): 0,
        ("D-20170412", "C:2359"): 1, ("D-20170412", "M:2359"): 200,
        ("D-20170413", "C:0000"): 1, ("D-20170413", "M:0000"): 10,
    }
    assert rows == pytest.approx(expected)


def test_order_count_counter_and_ranges(spark, golden_dir):
    assert batch.order_count(spark, golden_dir).collect()[0]["total"] == 6
    counters = {r["key"]: r["value"] for r in batch.kv_day_counter(spark, golden_dir).collect()}
    assert counters == {"TOPUP-20170412": 4.0, "TOPUP-20170413": 1.0}
    log = spark.read.parquet(f"{golden_dir}/recharge_log.parquet").where("offset <= 3")
    ranges = offsets.batch_offset_ranges(log).collect()
    assert [(r["from_offset"], r["next_offset"]) for r in ranges] == [(0, 4)]


def test_latency_of_first_record(spark, golden_dir):
    latency = {r["offset"]: r["latency_ms"] for r in batch.latency_ms(spark, golden_dir).collect()}
    assert latency[0] == 1124
    assert latency[5] == -500


BAD_CASES = [
    ("{bad", "malformed_json"),
    ("", "malformed_json"),
    (None, "malformed_json"),
    ("[]", "malformed_json"),
    ('""', "malformed_json"),
    (record(service=...), "missing_service"),
    (record(service=None), "missing_service"),
    (record(result=...), "missing_result"),
    (record(request="20170412"), "bad_request_id"),
    (record(request="201713120300178760001"), "bad_request_id"),
    (record(request="201702300300178760001"), "bad_request_id"),
    (record(request=...), "bad_request_id"),
    (record(fee=...), "bad_fee"),
    (record(fee="abc"), "bad_fee"),
    (record(fee="NaN"), "bad_fee"),
    (record(fee=""), "bad_fee"),
    (record(fee="100000000000000"), "bad_fee"),
    (record(notify=...), "bad_notify_time"),
    (record(notify="2017041203001900"), "bad_notify_time"),
    (record(notify="2017-04-12 03:00:19.000"), "bad_notify_time"),
]


@pytest.mark.parametrize("value,reason", BAD_CASES)
def test_rejects(spark, tmp_path, value, reason):
    folder = write_tables(spark, str(tmp_path), [("recharge", 0, 0, datetime(2017, 4, 12), value)])
    rejects = batch.recharge_rejects(spark, folder).collect()
    assert [(r["reason"], r["value"]) for r in rejects] == [(reason, value)]
    assert batch.recharge_facts(spark, folder).count() == 0


KEPT_CASES = [
    (record(result="9999", fee=..., notify=...), 0, "100"),
    (record(result=0), 0, "100"),
    (record(result="0000 "), 0, "100"),
    (record(province=...), 1, "unknown"),
    (record(province=" 100"), 1, " 100"),
    (record(province=100), 1, "100"),
    (record(fee="-50"), 1, "100"),
    (record(fee=" 12.5 "), 1, "100"),
    (record(fee="1.5E3"), 1, "100"),
    (record(fee=1000), 1, "100"),
]


@pytest.mark.parametrize("value,success,province", KEPT_CASES)
def test_kept(spark, tmp_path, value, success, province):
    folder = write_tables(spark, str(tmp_path), [("recharge", 0, 0, datetime(2017, 4, 12), value)])
    facts = batch.recharge_facts(spark, folder).collect()
    assert [(f["success"], f["province_code"]) for f in facts] == [(success, province)]
    if not success:
        assert float(facts[0]["money"]) == 0 and facts[0]["cost_ms"] == 0


def test_filtered_services_and_copies(spark, tmp_path):
    t = datetime(2017, 4, 12)
    rows = [
        ("recharge", 0, 0, t, record(service="reChargeNotifyReq ")),
        ("recharge", 0, 1, t, record(service="sendRechargeReq")),
        ("recharge", 0, 2, t, record()),
        ("recharge", 0, 2, t, record()),
        ("recharge", 0, 3, t, record()),
    ]
    folder = write_tables(spark, str(tmp_path), rows)
    assert sorted(r["offset"] for r in batch.recharge_facts(spark, folder).collect()) == [2, 3]
    assert batch.recharge_rejects(spark, folder).count() == 0
