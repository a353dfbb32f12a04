"""The key-value writer, with a made-up client that appends its commands to a
file (executor tasks run in other processes than the test)."""

import functools
import json
import os
from datetime import UTC, datetime

from tests.builders import DIM_ROWS, LOG_SCHEMA, record
from topwatch.sources import log_stream
from topwatch.streaming import jobs
from topwatch.streaming.sinks import publish_serving_rows, send_changes


class FileClient:
    """Made up for the test: records commands instead of talking to a store."""

    def __init__(self, path):
        self.path = path

    def pipeline(self):
        return FilePipeline(self.path)


class FilePipeline:
    def __init__(self, path):
        self.path = path
        self.commands = []

    def hset(self, key, field, value):
        self.commands.append(["hset", key, field, value])

    def set(self, key, value):
        self.commands.append(["set", key, value])

    def expire(self, key, seconds):
        self.commands.append(["expire", key, seconds])

    def hdel(self, key, field):
        self.commands.append(["hdel", key, field])

    def expireat(self, key, at):
        self.commands.append(["expireat", key, at])

    def execute(self):
        with open(self.path, "a") as out:
            for c in self.commands:
                out.write(json.dumps(c) + "\n")
        self.commands = []


def apply(commands):
    hashes, plain, ttl = {}, {}, {}
    for c in commands:
        if c[0] == "hset":
            hashes.setdefault(c[1], {})[c[2]] = c[3]
        elif c[0] == "set":
            plain[c[1]] = c[2]
        else:
            ttl[c[1]] = c[2]
    return hashes, plain, ttl


def test_publish_is_replay_safe(spark, tmp_path):
    log = str(tmp_path / "commands.jsonl")
    rows = spark.createDataFrame(
        [("A-1", "total", 5.0), ("A-1", "success", 4.0), ("D-1", "C:0300", 3.0), ("TOPUP-1", None, 4.0)],
        "key string, field string, value double",
    )
    folder = str(tmp_path)

    def connect():
        return FileClient(os.path.join(folder, "commands.jsonl"))

    publish_serving_rows(rows, connect, chunk=2)
    with open(log) as f:
        once = apply([json.loads(line) for line in f])
    publish_serving_rows(rows, connect, chunk=2)
    with open(log) as f:
        twice = apply([json.loads(line) for line in f])
    assert once == twice
    hashes, plain, ttl = once
    assert hashes == {"A-1": {"total": 5.0, "success": 4.0}, "D-1": {"C:0300": 3.0}}
    assert plain == {"TOPUP-1": 4.0}
    assert ttl == {"A-1": 172800, "D-1": 172800}


def test_monitor_sends_sets_deletes_and_expiry(spark, tmp_path):
    """A day that restarts loses its old fields, and only the written day's keys are renewed."""
    at, folder = datetime(2017, 4, 12, 1, tzinfo=UTC), str(tmp_path)
    spark.createDataFrame([("topup.notify", 0, 0, at, record())], LOG_SCHEMA).write.parquet(f"{folder}/log")
    stored = spark.createDataFrame(
        [("D-20170412", "C:0100", "7", datetime(2017, 4, 11, tzinfo=UTC)), ("A-20170411", "total", "3", None)],
        "key string, field string, value string, expire_at timestamp",
    )
    ledger = spark.createDataFrame([], "topicName string, partitionId int, offset bigint, groupId string")
    dim = spark.createDataFrame(DIM_ROWS, "province_code string, province_name string")
    send = functools.partial(send_changes, connect=lambda: FileClient(f"{folder}/sent.jsonl"))
    query = jobs.start_realtime_kpi_monitor(spark, log_stream(spark, f"{folder}/log"), ledger, dim, stored, f"{folder}/run", send=send)
    query.awaitTermination()
    with open(f"{folder}/sent.jsonl") as f:
        sent = [json.loads(line) for line in f]
    assert [c for c in sent if c[0] == "hdel"] == [["hdel", "D-20170412", "C:0100"]]
    assert ["hset", "A-20170412", "total", 1.0] in sent
    expiry = {c[1]: c[2] for c in sent if c[0] == "expireat"}
    assert expiry == dict.fromkeys([f"{x}-20170412" for x in "ABCD"], int(at.timestamp()) + 172800)
