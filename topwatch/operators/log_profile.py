"""Which fields the log's records carry, to notice changed formats before they break the KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topwatch.functions import record_kinds
from topwatch.operators.records import POSITION, one_per_position


def log_field_profile(log: DataFrame) -> DataFrame:
    """Per topic, top-level field and JSON type: number of records, and when they were first and last seen.

    Covers all records that are a JSON object, of any service. Most records of a topic have the same fields
    and types, so records are counted by this shape first and only the few shapes are taken apart. A record
    with an object that repeats a name inside another field is left out.
    """
    shapes = one_per_position(log.select(*POSITION, "log_ts", record_kinds(F.col("value")).alias("shape")).where("shape IS NOT NULL"))
    counts = shapes.groupBy("topic", "shape").agg(
        F.count("*").alias("records"), F.min("log_ts").alias("first_seen"), F.max("log_ts").alias("last_seen")
    )
    fields = counts.select("topic", F.inline("shape"), "records", "first_seen", "last_seen")
    return fields.groupBy("topic", "field", "value_type").agg(
        F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
