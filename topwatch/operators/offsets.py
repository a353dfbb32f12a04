"""Consumer positions: the ranges a batch consumed, the stored ledger, and
selecting what a consumer group has not processed yet.

The ledger ``(topicName, partitionId, offset, groupId)`` stores for each
partition and group the next offset to read (an exclusive end). It has one
row per partition and group, so it is small next to the log, and Spark joins it
as a broadcast while its size allows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topwatch import settings

LEDGER_COLUMNS = ["topic", "partition", "next_offset", "group_id"]


def batch_offset_ranges(log: DataFrame) -> DataFrame:
    """Least offset and greatest offset plus one of each partition in a batch.

    Taken on raw rows, before any parse or filter, so every delivered record
    advances the range. A partial aggregation: one row per partition and task
    crosses the shuffle, however skewed the partitions are.
    """
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("next_offset")
    )


def ledger_rows(ledger: DataFrame) -> DataFrame:
    """The stored ledger with our column names, one row per key."""
    return ledger.select(
        F.col("topicName").alias("topic"),
        F.col("partitionId").alias("partition"),
        F.col("offset").alias("next_offset"),
        F.col("groupId").alias("group_id"),
    ).distinct()


def offset_ledger_scan(ledger: DataFrame, group: str = settings.DEFAULT_GROUP) -> DataFrame:
    """One group's stored positions (the group name matched exactly)."""
    return ledger_rows(ledger).where(F.col("group_id") == F.lit(group))


def _may_be_unprocessed(positions: DataFrame) -> Column:
    """A test on the log's own columns that every unprocessed record passes, for the scan to skip old files by.

    Neighbouring partitions of a topic share one test against the least of their positions, so it has about
    one term for each topic. Positions are as few as the log's partitions.
    """
    known = (
        positions.groupBy("topic", "partition")
        .agg(F.min("next_offset").alias("least"), F.count_if(F.col("next_offset").isNull()).alias("open"))
        .where("open = 0")
        .withColumn("run", F.col("partition") - F.row_number().over(Window.partitionBy("topic").orderBy("partition")))
        .groupBy("topic", "run")
        .agg(F.min("partition").alias("first"), F.max("partition").alias("last"), F.min("least").alias("least"))
        .where("topic IS NOT NULL AND first IS NOT NULL")
    )
    test = F.lit(True)
    for row in known.collect():
        elsewhere = F.col("topic").isNull() | (F.col("topic") != row["topic"]) | F.col("partition").isNull()
        elsewhere = elsewhere | (F.col("partition") < row["first"]) | (F.col("partition") > row["last"])
        test = test & (elsewhere | (F.col("offset") >= row["least"]))
    return test


def unprocessed_records(log: DataFrame, ledger: DataFrame, group: str = settings.DEFAULT_GROUP) -> DataFrame:
    """Log rows at or after the group's stored position of their partition.

    A partition without a stored position is read from its first record; a
    position beyond a partition's end selects nothing; ledger rows of topics
    absent from the log have no effect. Copies of a position are kept, to be
    removed once rows are narrow. Works the same on a streaming log, where it
    is a stream-static join.
    """
    positions = offset_ledger_scan(ledger, group).select("topic", "partition", "next_offset")
    selected = log.where(_may_be_unprocessed(positions)).join(positions, on=["topic", "partition"], how="left").where(
        F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    )
    return selected.select("topic", "partition", "offset", "log_ts", "value")


def resume_from_offsets(log: DataFrame, ledger: DataFrame, group: str = settings.DEFAULT_GROUP) -> DataFrame:
    """The records ``group`` has not processed yet, one row per position."""
    return unprocessed_records(log, ledger, group).distinct()


def offset_ledger_upsert(
    ledger: DataFrame, batch_log: DataFrame, group: str = settings.DEFAULT_GROUP
) -> DataFrame:
    """The whole ledger after storing a batch's next positions for ``group``.

    Each partition with records in the batch gets ``greatest offset + 1``,
    replacing the stored value even if lower, or added if absent; every other
    row (other groups, topics gone from the log) is unchanged.
    """
    fresh = batch_offset_ranges(batch_log).select(
        "topic", "partition", "next_offset", F.lit(group).alias("group_id")
    )
    kept = ledger_rows(ledger).join(
        fresh.select("topic", "partition", "group_id"),
        on=["topic", "partition", "group_id"],
        how="left_anti",
    )
    return kept.unionByName(fresh).select(*LEDGER_COLUMNS)


def consumer_lag(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Unread records of every consumer group in every log partition, and since when the next one has waited.

    The stored positions cut a partition into sections, which are counted once for all groups. So the log
    is never multiplied by the groups; only these counts are.
    """
    held = ledger_rows(ledger)
    cuts = held.groupBy("topic", "partition").agg(F.collect_set("next_offset").alias("cuts"))
    passed = F.size(F.filter("cuts", lambda cut: cut <= F.col("offset")))
    sections = (
        log.select("topic", "partition", "offset", "log_ts")
        .distinct()
        .join(cuts, ["topic", "partition"], "left")
        .groupBy("topic", "partition", F.when(F.col("cuts").isNotNull(), passed).alias("section"))
        .agg(F.min(F.struct("offset", "log_ts")).alias("first"), F.max("offset").alias("last"), F.count("*").alias("n"))
    )
    partitions = sections.groupBy("topic", "partition").agg(
        (F.max("last") + 1).alias("end_offset"), F.array_sort(F.collect_list(F.struct("first", "n"))).alias("sections")
    )
    # The result has a row for each pair of a group and a partition, so this product is no larger than it.
    pairs = partitions.crossJoin(held.select("group_id").distinct()).join(held, ["topic", "partition", "group_id"], "left")
    start = F.col("next_offset")
    unread = F.filter("sections", lambda s: start.isNull() | (s["first"]["offset"] >= start))
    return pairs.withColumn("unread", unread).select(
        "group_id",
        "topic",
        "partition",
        "next_offset",
        "end_offset",
        F.aggregate("unread", F.lit(0).cast("bigint"), lambda total, s: total + s["n"]).alias("pending"),
        F.get("unread", F.lit(0))["first"]["log_ts"].alias("waiting_since"),
    )


#: Offsets that one task puts in order.
GAP_RANGE = 1_000_000


def offset_gaps(log: DataFrame) -> DataFrame:
    """Every range of offsets missing between two records of a partition, and the times of those records.

    Offsets are put in order range by range, so a partition is never sorted in one task; what is missing
    between two ranges follows from their last and first records alone. Copies of a position change nothing.
    """
    place = ["topic", "partition", "range"]
    record = F.struct("offset", "log_ts")
    rows = log.select("topic", "partition", F.floor(F.col("offset") / GAP_RANGE).alias("range"), record.alias("record"))
    rows = rows.repartition(*place)
    inside = rows.select(*place[:2], "record", F.lead("record").over(Window.partitionBy(*place).orderBy("record")).alias("next"))
    ends = rows.groupBy(*place).agg(F.min("record").alias("first"), F.max("record").alias("record"))
    between = ends.select(*place[:2], "record", F.lead("first").over(Window.partitionBy(*place[:2]).orderBy("range")).alias("next"))
    missing = F.col("next.offset") - F.col("record.offset") - 1
    return (
        inside.unionByName(between)
        .where(missing > 0)
        .select(
            *place[:2],
            (F.col("record.offset") + 1).alias("first_missing"),
            (F.col("next.offset") - 1).alias("last_missing"),
            missing.alias("missing"),
            F.col("record.log_ts").alias("before_ts"),
            F.col("next.log_ts").alias("after_ts"),
        )
    )
