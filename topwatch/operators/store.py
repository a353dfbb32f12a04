"""Stored KPI totals: upserts of absolute values and additions of new sums.

The store is a table ``(key, field, value, expire_at)``; counters have a NULL
field. Stored values are text and are read as numbers, NULL when they are not.
Every operation is a union plus one aggregation on ``(key, field)``, so it
needs no join of the large side and never reads a group into one task.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topwatch import settings
from topwatch.functions import number_text

STORE_COLUMNS = ["key", "field", "value", "expire_at"]

HASH_PREFIXES = (
    settings.DAILY_KEY_PREFIX,
    settings.HOURLY_KEY_PREFIX,
    settings.PROVINCE_KEY_PREFIX,
    settings.MINUTE_KEY_PREFIX,
)


def stored_values(store: DataFrame) -> DataFrame:
    """One row per stored ``(key, field)``, value parsed as a double."""
    return store.dropDuplicates(["key", "field"]).select(
        "key",
        "field",
        number_text(F.col("value").cast("string")).alias("value"),
        F.col("value").isNotNull().alias("stored"),
        "expire_at",
    )


def hash_keys_only(df: DataFrame) -> DataFrame:
    """Rows of the four KPI families (``A-`` to ``D-``), no counters."""
    cond = F.lit(False)
    for prefix in HASH_PREFIXES:
        cond = cond | F.col("key").startswith(prefix)
    return df.where(cond & F.col("field").isNotNull())


def counter_keys_only(df: DataFrame) -> DataFrame:
    return df.where(F.col("field").isNull())


def add_to_stored(store: DataFrame, new_sums: DataFrame) -> DataFrame:
    """Stored value (0 if absent) plus new sum (0 if absent) per ``(key, field)``.

    A stored value that is not a number makes the result NULL. Adding two
    batches one after the other equals adding their union.
    """
    stored = stored_values(store).select(
        "key", "field", "value", F.lit(True).alias("from_store")
    )
    fresh = new_sums.select("key", "field", F.col("value").cast("double"), F.lit(False).alias("from_store"))
    both = stored.unionByName(fresh)
    bad = F.max(F.when(F.col("from_store") & F.col("value").isNull(), 1).otherwise(0))
    return both.groupBy("key", "field").agg(
        F.when(bad == 1, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.sum("value"), F.lit(0.0)))
        .alias("value")
    )


def serving_upsert(store: DataFrame, new_rows: DataFrame, written_at: datetime) -> DataFrame:
    """The store after writing fresh absolute values.

    A new row replaces the stored row of the same key and field (never a sum);
    every key written gets ``expire_at = written_at + 48 h`` on all its fields,
    stored ones included; untouched keys keep value and expiry. Writing the
    same rows twice gives the same store.
    """
    expires = F.lit(written_at) + F.expr(f"INTERVAL {int(settings.IDLE_TIMEOUT.total_seconds())} SECONDS")
    stored = stored_values(store).select(
        "key", "field", "value", "expire_at", F.lit(0).alias("rank")
    )
    fresh = new_rows.select(
        "key",
        "field",
        F.col("value").cast("double"),
        F.lit(None).cast("timestamp").alias("expire_at"),
        F.lit(1).alias("rank"),
    )
    merged = (
        stored.unionByName(fresh)
        .groupBy("key", "field")
        .agg(
            F.max_by(F.struct("value", "expire_at"), "rank").alias("kept"),
            F.max("rank").alias("written"),
        )
    )
    key_written = F.max("written").over(Window.partitionBy("key")) == 1
    return merged.select(
        "key",
        "field",
        F.col("kept.value").alias("value"),
        F.when(key_written, expires).otherwise(F.col("kept.expire_at")).alias("expire_at"),
    )
