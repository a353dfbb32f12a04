"""Streaming source of the log.

The log lands as Parquet files with the columns of ``recharge_log``; a file
stream picks them up in arrival order and starts from the earliest file. On a
cluster with Kafka the same jobs take ``spark.readStream.format("kafka")`` with
``startingOffsets="earliest"`` and ``value`` cast to string, projected to the
same five columns.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOG_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("log_ts", TimestampType()),
        StructField("value", StringType()),
    ]
)


def log_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet log files at ``path``, a landing folder or one file."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern with one choice, a path may name a file or a folder in any file system.
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}" if folder else f"{{{name}}}")


def kafka_log_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str] | tuple[str, ...],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """The log straight from Kafka, as the same five columns.

    Needs the Spark Kafka connector on the classpath. ``starting_offsets`` is
    ``earliest`` or the JSON built by :func:`kafka_starting_offsets`; it only
    applies to a new checkpoint, after which the checkpoint is the authority.
    If Kafka has deleted offsets that were not read yet, the query fails; only
    ``fail_on_data_loss=False`` lets it go on without them.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("log_ts"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_starting_offsets(group_positions: DataFrame, partitions: DataFrame) -> str:
    """``startingOffsets`` JSON for Kafka from one group's stored positions.

    Kafka wants every partition listed: ``partitions`` (``topic``,
    ``partition``) names them all, and partitions without a stored position
    get ``-2`` (earliest). The result has one entry per log partition, a few
    thousand at most, so it is built on the driver.
    """
    rows = (
        partitions.select("topic", "partition")
        .distinct()
        .join(group_positions.select("topic", "partition", "next_offset"), ["topic", "partition"], "left")
        .collect()
    )
    offsets: dict[str, dict[str, int]] = {}
    for r in rows:
        position = r["next_offset"] if r["next_offset"] is not None else -2
        offsets.setdefault(r["topic"], {})[str(r["partition"])] = int(position)
    return json.dumps(offsets, sort_keys=True)
