"""Word-count edits against a one-edit-at-a-time replay, ledger upserts, the
incremental-run law and replay safety of the serving-store upsert."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from topwatch.operators import offsets, store, wordcount
from topwatch.plans import runs, storage

EDIT_SCHEMA = "edit_id bigint, tx_id bigint, action string, words string, count string, edit_ts timestamp"


def replay_edits(rows, edits):
    """Apply the edits one at a time, in edit_id order."""
    table = list(rows)
    by_tx = {}
    for e in edits:
        if e["action"] == "insert":
            by_tx.setdefault(e["tx_id"], []).append(e)
    done = set()
    for e in sorted(edits, key=lambda e: e["edit_id"]):
        if e["action"] == "delete":
            if e["words"] is not None:
                table = [r for r in table if r[0] != e["words"]]
        elif e["tx_id"] not in done:
            done.add(e["tx_id"])
            converted = []
            for i in by_tx[e["tx_id"]]:
                text = i["count"]
                if text is None:
                    converted.append((i["words"], None))
                    continue
                t = text.strip(" ")
                digits = t[1:] if t[:1] in "+-" else t
                if not digits.isdigit() or not -(2**31) <= int(t) < 2**31:
                    converted = None
                    break
                converted.append((i["words"], int(t)))
            if converted is not None:
                table.extend(converted)
    return Counter(table)


def test_maintenance_matches_replay_on_odd_tables(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/wordcount.parquet")
    edits = spark.read.parquet(f"{odd_dir}/wordcount_edits.parquet")
    expected = replay_edits([tuple(r) for r in table.collect()], [r.asDict() for r in edits.collect()])
    got = Counter(tuple(r) for r in wordcount.wordcount_maintenance(table, edits).collect())
    assert got == expected


def test_maintenance_cases(spark):
    t = datetime(2025, 1, 1)
    table = spark.createDataFrame([("spark", 3), ("hadoop", 5), (None, 1), ("Hadoop", 2)], "words string, count int")
    edits = spark.createDataFrame(
        [
            (1, 1, "insert", "hadoop", "10", t), (2, 1, "insert", "php", "10", t),
            (3, 2, "delete", "hadoop", None, t),
            (4, 3, "insert", "java", "3.0", t), (5, 3, "insert", "go", "1", t),
            (6, 4, "insert", "hadoop", " 7", t), (7, 4, "insert", None, None, t),
            (8, 5, "delete", None, None, t),
            (9, 6, "insert", "x", "99999999999", t),
        ],
        EDIT_SCHEMA,
    )
    got = Counter(tuple(r) for r in wordcount.wordcount_maintenance(table, edits).collect())
    assert got == Counter([("spark", 3), (None, 1), ("Hadoop", 2), ("php", 10), ("hadoop", 7), (None, None)])
    appended = Counter(tuple(r) for r in wordcount.wordcount_append(table, edits).collect())
    assert appended[("go", 1)] == 0 and appended[("hadoop", 10)] == 1 and appended[("hadoop", 7)] == 1
    deleted = Counter(tuple(r) for r in wordcount.wordcount_delete(table, edits).collect())
    assert deleted == Counter([("spark", 3), (None, 1), ("Hadoop", 2)])


def test_ledger_resume_and_upsert(spark):
    t = datetime(2025, 1, 1)
    log = spark.createDataFrame(
        [("r", p, o, t, "{}") for p in range(3) for o in range(10)] + [("r", 0, 9, t, "{}")],
        "topic string, partition int, offset bigint, log_ts timestamp, value string",
    )
    ledger = spark.createDataFrame(
        [("r", 0, 4, "g1"), ("r", 1, 25, "g1"), ("r", 0, 2, "g2"), ("gone", 0, 7, "g1"), ("r", 0, 4, "g1")],
        "topicName string, partitionId int, offset bigint, groupId string",
    )
    selected = offsets.resume_from_offsets(log, ledger, "g1")
    assert sorted((r["partition"], r["offset"]) for r in selected.collect()) == [(0, o) for o in range(4, 10)] + [
        (2, o) for o in range(10)
    ]
    after = {tuple(r) for r in offsets.offset_ledger_upsert(ledger, offsets.unprocessed_records(log, ledger, "g1"), "g1").collect()}
    assert after == {("r", 0, 10, "g1"), ("r", 1, 25, "g1"), ("r", 2, 10, "g1"), ("r", 0, 2, "g2"), ("gone", 0, 7, "g1")}


def test_partitions_between_and_without_positions_are_read_from_the_start(spark):
    log = spark.createDataFrame(
        [(t, p, o, None, f"{o}") for t in ("r", None) for p in (0, 1, 2, 3, None) for o in range(6)],
        "topic string, partition int, offset bigint, log_ts timestamp, value string",
    )
    held = [("r", 0, 5, "g"), ("r", 1, 2, "g"), ("r", 3, 4, "g"), ("r", 2, 5, "other"), (None, 1, 5, "g"), ("r", None, 5, "g")]
    ledger = spark.createDataFrame(held, "topicName string, partitionId int, offset bigint, groupId string")
    start = {(t, p): o for t, p, o, g in held if g == "g" and t is not None and p is not None}
    expected = {(r["topic"], r["partition"], r["offset"]) for r in log.collect() if r["offset"] >= start.get((r["topic"], r["partition"]), 0)}
    found = offsets.resume_from_offsets(log, ledger, "g").collect()
    assert {(r["topic"], r["partition"], r["offset"]) for r in found} == expected and len(found) == len(expected)


def test_two_incremental_runs_equal_one(spark, tmp_path, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/recharge_log.parquet")
    ledger = spark.read.parquet(f"{odd_dir}/offset_ledger.parquet")
    stored = spark.read.parquet(f"{odd_dir}/kpi_store.parquet")
    dim = spark.read.parquet(f"{odd_dir}/province_dim.parquet")
    cut = log.agg(F.percentile_approx("log_ts", 0.5)).first()[0]
    once = runs.incremental_kpi_step(log, ledger, stored, dim, str(tmp_path / "once"))
    first = runs.incremental_kpi_step(log.where(F.col("log_ts") <= F.lit(cut)), ledger, stored, dim, str(tmp_path / "two"), version=1)
    second = runs.incremental_kpi_step(
        log,
        spark.read.parquet(first["ledger"]),
        spark.read.parquet(first["store"]),
        dim,
        str(tmp_path / "two"),
        version=2,
    )

    def totals(path):
        return {(r["key"], r["field"]): r["value"] for r in spark.read.parquet(path).select("key", "field", F.col("value").cast("double")).collect()}

    a, b = totals(once["store"]), totals(second["store"])
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k]), k
    # A run that broke off before it stored its positions leaves totals that must not be used.
    storage.write_snapshot(spark.read.parquet(first["store"]), str(tmp_path / "two/store"), 3)
    stored_totals, positions = runs.last_incremental_state(spark, str(tmp_path / "two"))
    assert [stored_totals.inputFiles(), positions.inputFiles()] == [spark.read.parquet(second[t]).inputFiles() for t in ("store", "ledger")]
    assert runs.last_incremental_state(spark, str(tmp_path / "none")) is None
    ledger_once = {tuple(r) for r in spark.read.parquet(once["ledger"]).collect()}
    ledger_twice = {tuple(r) for r in spark.read.parquet(second["ledger"]).collect()}
    assert ledger_once == ledger_twice


def test_serving_upsert_replay_leaves_store_unchanged(spark):
    at = datetime(2025, 6, 3)
    stored = spark.createDataFrame(
        [("A-1", "total", "5", at), ("A-1", "old", "x", at), ("B-2", "total01", "7", None), ("TOPUP-1", None, "3", None)],
        "key string, field string, value string, expire_at timestamp",
    )
    fresh = spark.createDataFrame([("A-1", "total", 9.0), ("C-1", "North", 1.0)], "key string, field string, value double")
    once = store.serving_upsert(stored, fresh, at)
    as_text = once.select("key", "field", F.col("value").cast("string").alias("value"), "expire_at")
    twice = store.serving_upsert(as_text, fresh, at)
    rows = {(r["key"], r["field"]): (r["value"], r["expire_at"]) for r in once.collect()}
    expires = at + timedelta(hours=48)
    assert rows == {
        ("A-1", "total"): (9.0, expires),
        ("A-1", "old"): (None, expires),
        ("B-2", "total01"): (7.0, None),
        ("TOPUP-1", None): (3.0, None),
        ("C-1", "North"): (1.0, expires),
    }
    assert {(r["key"], r["field"]): (r["value"], r["expire_at"]) for r in twice.collect()} == rows


def test_running_totals_of_two_batches_equal_their_union(spark):
    stored = spark.createDataFrame([("A-1", "total", "5", None), ("A-1", "bad", "x", None)], "key string, field string, value string, expire_at timestamp")
    b1 = spark.createDataFrame([("A-1", "total", 2.0), ("A-1", "bad", 1.0), ("TOPUP-1", None, 1.0)], "key string, field string, value double")
    b2 = spark.createDataFrame([("A-1", "total", 3.0), ("TOPUP-1", None, 4.0)], "key string, field string, value double")
    step = store.add_to_stored(stored, b1).select("key", "field", F.col("value").cast("string").alias("value"), F.lit(None).cast("timestamp").alias("expire_at"))
    two = {(r["key"], r["field"]): r["value"] for r in store.add_to_stored(step, b2).collect()}
    one = {(r["key"], r["field"]): r["value"] for r in store.add_to_stored(stored, b1.unionByName(b2)).collect()}
    assert two == one == {("A-1", "total"): 10.0, ("A-1", "bad"): None, ("TOPUP-1", None): 5.0}


def test_kafka_starting_offsets_lists_every_partition(spark):
    import json

    from topwatch.sources import kafka_starting_offsets

    positions = spark.createDataFrame([("a", 0, 15), ("gone", 1, 3)], "topic string, partition int, next_offset bigint")
    partitions = spark.createDataFrame([("a", 0), ("a", 1), ("b", 0), ("a", 0)], "topic string, partition int")
    assert json.loads(kafka_starting_offsets(positions, partitions)) == {"a": {"0": 15, "1": -2}, "b": {"0": -2}}
