"""Small log tables built by the tests. Every record here is made up for the
tests; none comes from a real system."""

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

LOG_SCHEMA = "topic string, partition int, offset bigint, log_ts timestamp, value string"

# Province dimension used by the hand-built cases (made-up labels).
DIM_ROWS = [("100", "North"), ("200", "South"), ("210", "East"), ("211", "East")]


def record(service="reChargeNotifyReq", result="0000", fee="1000", request="201704120300178760001",
           notify="20170412030019000", province="100", **extra) -> str:
    fields = {
        "serviceName": service,
        "bussinessRst": result,
        "chargefee": fee,
        "requestId": request,
        "receiveNotifyTime": notify,
        "provinceCode": province,
    }
    fields.update(extra)
    return json.dumps({k: v for k, v in fields.items() if v is not ...})


def golden_log(start: datetime = datetime(2017, 4, 12, 0, 0)):
    """Seven hand-checkable records on one partition (offsets 0 to 6)."""
    values = [
        record(),
        record(service="RECHARGENOTIFYREQ", fee="50.5", request="201704120300590000002", notify="20170412030101500"),
        record(result="9999", fee="3000", request="201704120301000000003", notify="20170412030100250", province="200"),
        record(service="payNotifyReq", fee="700", request="201704120302000000004", notify="20170412030201000"),
        json.dumps({"serviceName": "reChargeNotifyReq", "bussinessRst": "0000", "chargefee": 200,
                    "requestId": "201704122359599000005", "receiveNotifyTime": "20170413000000100",
                    "provinceCode": "999"}),
        record(fee="10", request="201704130000010000006", notify="20170413000000500", province="210"),
        record(fee="5", request="201704120300300000007", notify="20170412030031000"),
    ]
    return [("recharge", 0, i, start + timedelta(minutes=i), v) for i, v in enumerate(values)]


def write_tables(spark: SparkSession, folder: str, log_rows, dim_rows=DIM_ROWS, ledger_rows=(), store_rows=()) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(list(log_rows), LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "recharge_log.parquet")
    )
    spark.createDataFrame(list(dim_rows), "province_code string, province_name string").write.mode(
        "overwrite"
    ).parquet(os.path.join(folder, "province_dim.parquet"))
    spark.createDataFrame(
        list(ledger_rows), "topicName string, partitionId int, offset bigint, groupId string"
    ).write.mode("overwrite").parquet(os.path.join(folder, "offset_ledger.parquet"))
    spark.createDataFrame(
        list(store_rows), "key string, field string, value string, expire_at timestamp"
    ).write.mode("overwrite").parquet(os.path.join(folder, "kpi_store.parquet"))
    return folder


def serving_dict(df) -> dict:
    return {(r["key"], r["field"]): r["value"] for r in df.collect()}
