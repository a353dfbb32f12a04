"""Idle expiry of a day's KPI keys, with the arrival time ``log_ts`` as clock.

Every fact writes the keys of its day, and a day's keys expire 48 hours after
their last write. A gap of more than 48 hours between consecutive arrivals of
one day therefore ends a session: the totals restart from zero.

The sessions are found without ever ordering a day's facts in one task. The
facts are first summed per day and hour of arrival (a partial aggregation
that shrinks any volume to at most 24 rows per day and hour of log time).
Within one hour no gap can exceed 48 hours, so a session boundary always lies
between two such hour summaries, and a window over the few summaries of a
day finds every boundary exactly.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topwatch import settings
from topwatch.operators.store import hash_keys_only, stored_values

_TIMEOUT_SECONDS = int(settings.IDLE_TIMEOUT.total_seconds())


def arrival_hour() -> F.Column:
    """Hour of arrival as whole hours since the epoch, independent of time zone."""
    return F.floor(F.unix_micros(F.col("log_ts")) / F.lit(3_600_000_000)).cast("bigint")


def _seconds_between(later: F.Column, earlier: F.Column) -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)


def day_sessions(hour_summaries: DataFrame) -> DataFrame:
    """Mark the hour summaries of each day's last session.

    Input: ``day, hour_bucket, first_ts, last_ts`` plus any measures. Output
    adds ``session`` (0 for the first session of the day), ``in_last`` (the
    summary belongs to the day's last session), ``day_first_ts`` and
    ``day_last_ts``.
    """
    by_time = Window.partitionBy("day").orderBy("hour_bucket")
    whole_day = Window.partitionBy("day")
    gap = _seconds_between(F.col("first_ts"), F.lag("last_ts").over(by_time))
    starts = F.when(gap > _TIMEOUT_SECONDS, 1).otherwise(0)
    with_session = hour_summaries.withColumn("session", F.sum(starts).over(by_time))
    return (
        with_session.withColumn("in_last", F.col("session") == F.max("session").over(whole_day))
        .withColumn("day_first_ts", F.min("first_ts").over(whole_day))
        .withColumn("day_last_ts", F.max("last_ts").over(whole_day))
    )


def _is_live(last_ts: F.Column, as_of: F.Column) -> F.Column:
    return _seconds_between(as_of, last_ts) <= _TIMEOUT_SECONDS


def idle_expiry(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Daily KPIs as the store holds them at ``as_of``.

    Facts arriving after ``as_of`` are ignored. A day is live when its last
    arrival is at most 48 hours before ``as_of``; its figures cover only its
    last session. Expired days are absent.
    """
    at = F.lit(as_of).cast("timestamp")
    hours = (
        facts.where(F.col("log_ts") <= at)
        .groupBy("day", arrival_hour().alias("hour_bucket"))
        .agg(
            F.min("log_ts").alias("first_ts"),
            F.max("log_ts").alias("last_ts"),
            F.count(F.lit(1)).alias("total"),
            F.sum("success").alias("success"),
            F.sum("money").alias("money"),
            F.sum("cost_ms").alias("cost_ms"),
        )
    )
    sessions = day_sessions(hours)
    return (
        sessions.where(F.col("in_last") & _is_live(F.col("day_last_ts"), at))
        .groupBy("day")
        .agg(
            F.sum("total").cast("bigint").alias("total"),
            F.sum("success").cast("bigint").alias("success"),
            F.sum("money").cast("double").alias("money"),
            F.sum("cost_ms").cast("bigint").alias("cost_ms"),
        )
    )


def hourly_serving_sums(rows_by_hour: DataFrame) -> DataFrame:
    """Exact sums per ``(day, hour_bucket, key, field)`` of serving rows that
    carry their day and arrival hour."""
    return rows_by_hour.groupBy("day", "hour_bucket", "key", "field").agg(
        F.sum(F.col("value").cast("decimal(38,4)")).alias("value")
    )


def expiring_store(
    field_sums: DataFrame, hour_bounds: DataFrame, store: DataFrame, clock_end: datetime
) -> DataFrame:
    """The A- to D- keys of the serving store after all writes, with expiry.

    ``field_sums``: ``day, hour_bucket, key, field, value`` sums of new serving
    rows per arrival hour. ``hour_bounds``: ``day, hour_bucket, first_ts,
    last_ts`` of the facts. ``store``: the stored ``kpi_store`` rows.
    ``clock_end``: the greatest arrival time read.

    A stored key keeps counting only if it was still live at the day's first
    new write (its ``expire_at`` not before that write) and the day's writes never
    paused for more than 48 hours; otherwise the day restarts from zero at its
    last session. Days whose last write is more than 48 hours before
    ``clock_end`` are gone, and stored keys no fact touched stay only if they
    are still live at ``clock_end``.
    """
    end = F.lit(clock_end).cast("timestamp")
    sessions = day_sessions(hour_bounds)
    days = sessions.groupBy("day").agg(
        F.min("day_first_ts").alias("day_first_ts"),
        F.max("day_last_ts").alias("day_last_ts"),
        (F.max("session") == 0).alias("one_session"),
    )
    last_hours = sessions.where("in_last").select("day", "hour_bucket")
    fresh = (
        field_sums.join(last_hours, on=["day", "hour_bucket"])
        .groupBy("day", "key", "field")
        .agg(F.sum("value").cast("double").alias("value"))
        .withColumn("from_store", F.lit(False))
    )
    stored = (
        hash_keys_only(stored_values(store))
        .withColumn("day", F.expr("substring(key, 3)"))
        .select("day", "key", "field", "value", "expire_at", F.lit(True).alias("from_store"))
    )
    stored_with_day = stored.join(days, on="day", how="left")
    touched = F.col("day_first_ts").isNotNull()
    keeps_stored = F.when(
        touched,
        F.col("one_session") & (F.col("expire_at").isNull() | (F.col("expire_at") >= F.col("day_first_ts")))
        & _is_live(F.col("day_last_ts"), end),
    ).otherwise(F.col("expire_at").isNull() | (F.col("expire_at") >= end))
    kept_stored = stored_with_day.where(keeps_stored).select("key", "field", "value", "from_store")
    live_fresh = (
        fresh.join(days, on="day")
        .where(_is_live(F.col("day_last_ts"), end))
        .select("key", "field", "value", "from_store")
    )
    bad = F.max(F.when(F.col("from_store") & F.col("value").isNull(), 1).otherwise(0))
    return (
        kept_stored.unionByName(live_fresh)
        .groupBy("key", "field")
        .agg(F.when(bad == 1, F.lit(None).cast("double")).otherwise(F.sum("value")).alias("value"))
    )
