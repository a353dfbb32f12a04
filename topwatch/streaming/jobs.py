"""Streaming jobs. Each ``start_*`` function starts a query and returns it;
each job function of ``(spark, log_path, ...)`` runs the query over what is
available, stops, and returns the resulting table. ``copies=False`` tells that
the source delivers each log position once, as Kafka does.

State and output live under a run folder inside the cluster's shared
checkpoint folder; restarting with the same folder resumes from the
checkpoint, with no record lost or counted twice.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topwatch import settings
from topwatch.operators import diagnostics, dimensions, expiry, kpis, offsets, outages, records, serving, store
from topwatch.plans import storage
from topwatch.sources import LOG_COLUMNS, log_stream
from topwatch.streaming.common import (
    day_upserter,
    one_per_position,
    read_days,
    read_version_below,
    run_to_end,
    snapshot_upserter,
    start,
    stream_facts,
)

FAMILY_KEYS = ["family", "day", "hour", "minute", "province"]


def start_log_ingest(
    log: DataFrame, folder: str, topics=settings.DEFAULT_TOPICS, trigger: dict | None = None,
    copies: bool = True,
) -> StreamingQuery:
    """Append the subscribed topics' records, one row per position, to a raw
    table at ``<folder>/raw``, partitioned by topic."""
    raw = one_per_position(log.where(F.col("topic").isin(list(topics))), copies)
    writer = (
        raw.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("topic")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .option("path", f"{folder}/raw")
    )
    return start(log.sparkSession, writer, trigger)


def log_ingest(spark: SparkSession, log_path: str, folder: str | None = None, topics=settings.DEFAULT_TOPICS) -> DataFrame:
    folder = folder or storage.new_run_folder(spark, "log_ingest")
    run_to_end(start_log_ingest(log_stream(spark, log_path), folder, topics))
    return read_raw_table(spark, folder)


def read_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table written by the ingest stream."""
    schema = "topic string, partition int, offset bigint, log_ts timestamp, value string"
    return spark.read.schema(schema).parquet(f"{folder}/raw").select(*LOG_COLUMNS)


def start_facts_stream_write(log: DataFrame, folder: str, trigger: dict | None = None, copies: bool = True) -> StreamingQuery:
    """One exactly-once file sink for facts and quarantined records, so that
    each record is parsed once: ``<folder>/records``, partitioned by outcome
    and, for facts, by day."""
    writer = (
        one_per_position(records.usable_records(log), copies)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("outcome", "day")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .option("path", f"{folder}/records")
    )
    return start(log.sparkSession, writer, trigger)


def facts_stream_write(spark: SparkSession, log_path: str, folder: str | None = None) -> DataFrame:
    folder = folder or storage.new_run_folder(spark, "facts_stream_write")
    run_to_end(start_facts_stream_write(log_stream(spark, log_path), folder))
    return read_fact_table(spark, folder)


def _written_records(spark: SparkSession, folder: str, outcome: str) -> DataFrame:
    return spark.read.schema(records.USABLE_SCHEMA).parquet(f"{folder}/records").where(F.col("outcome") == outcome)


def read_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table written by the stream; ``day`` stays text."""
    return _written_records(spark, folder, "fact").select(*records.FACT_COLUMNS)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The records that the same stream could not use, each with the reason."""
    return _written_records(spark, folder, "reject").select(*records.REJECT_COLUMNS)


def start_stream_kpis(
    spark: SparkSession, log: DataFrame, dim: DataFrame, folder: str, trigger: dict | None = None,
    copies: bool = True,
) -> StreamingQuery:
    """One read of the stream, one grouping-sets aggregation for the four
    families, running totals in Spark state; each batch's updated totals are
    upserted into the days that it touches of the table ``<folder>/kpis``."""
    families = kpis.kpi_families(dimensions.label_provinces(stream_facts(log, copies), dim))
    writer = (
        families.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(day_upserter(spark, f"{folder}/kpis", FAMILY_KEYS))
    )
    return start(log.sparkSession, writer, trigger)


def _latest_or_empty(spark: SparkSession, root: str, columns: list[str], schema: str) -> DataFrame:
    df = read_days(spark, root)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*columns)


_FAMILY_SCHEMA = (
    "family string, day string, hour string, minute string, province string, "
    "total bigint, success bigint, money double, cost_ms bigint"
)


def stream_kpis(spark: SparkSession, log_path: str, dim: DataFrame, folder: str | None = None) -> DataFrame:
    folder = folder or storage.new_run_folder(spark, "stream_kpis")
    run_to_end(start_stream_kpis(spark, log_stream(spark, log_path), dim, folder))
    result = _latest_or_empty(spark, f"{folder}/kpis", FAMILY_KEYS + ["total", "success", "money", "cost_ms"], _FAMILY_SCHEMA)
    return result.withColumn("money", F.col("money").cast("double"))


def start_late_rows(spark: SparkSession, log: DataFrame, folder: str, trigger: dict | None = None, copies: bool = True) -> StreamingQuery:
    """Minute KPIs with no watermark: a record updates its own minute however
    late it arrives, and no minute ever closes."""
    minutes = kpis.kpi_minute(stream_facts(log, copies))
    writer = (
        minutes.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(day_upserter(spark, f"{folder}/minutes", ["day", "hour", "minute"]))
    )
    return start(log.sparkSession, writer, trigger)


def late_rows(spark: SparkSession, log_path: str, folder: str | None = None) -> DataFrame:
    folder = folder or storage.new_run_folder(spark, "late_rows")
    run_to_end(start_late_rows(spark, log_stream(spark, log_path), folder))
    return _latest_or_empty(
        spark,
        f"{folder}/minutes",
        ["day", "hour", "minute", "success", "money"],
        "day string, hour string, minute string, success bigint, money double",
    )


def _stored_counters(stored: DataFrame, prefix: str) -> DataFrame:
    """Stored counters of one prefix; others belong to other jobs."""
    return store.counter_keys_only(store.stored_values(stored)).where(F.col("key").startswith(f"{prefix}-"))


def start_daily_success_counter(
    spark: SparkSession,
    log: DataFrame,
    stored: DataFrame,
    folder: str,
    prefix: str = settings.COUNTER_PREFIX,
    trigger: dict | None = None,
    copies: bool = True,
) -> StreamingQuery:
    """Per-day success counters: Spark state holds each day's running count;
    each batch publishes ``stored counter + running count`` for the days it
    touched into the snapshot table ``<folder>/counters``."""
    counts = kpis.daily_success_count(stream_facts(log, copies))
    root = f"{folder}/counters"
    baseline = _stored_counters(stored, prefix).select(
        "key", F.col("value").alias("stored_value"), F.lit(True).alias("has_stored")
    )

    def initial() -> DataFrame:
        return baseline.select("key", F.col("stored_value").alias("value"))

    upsert = snapshot_upserter(spark, root, ["key"], initial)

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = serving.kv_day_counter(batch, prefix).join(baseline, on="key", how="left")
        value = F.when(F.col("has_stored"), F.col("stored_value") + F.col("value")).otherwise(F.col("value"))
        upsert(fresh.select("key", value.alias("value")), batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(publish)
    )
    return start(log.sparkSession, writer, trigger)


def daily_success_counter_job(
    spark: SparkSession, log_path: str, stored: DataFrame, folder: str | None = None,
    prefix: str = settings.COUNTER_PREFIX,
) -> DataFrame:
    folder = folder or storage.new_run_folder(spark, "daily_success_counter_job")
    run_to_end(start_daily_success_counter(spark, log_stream(spark, log_path), stored, folder, prefix))
    result = storage.read_latest(spark, f"{folder}/counters")
    if result is None:
        result = _stored_counters(stored, prefix)
    return result.select("key", F.col("value").cast("double"))


# Summary state of the KPI monitor: exact sums per (day, arrival hour, key,
# field), the first and last arrival of each (day, arrival hour), and the
# greatest arrival read. It grows with the span of log time, not its volume.
_SUMS_SCHEMA = "day string, hour_bucket bigint, key string, field string, value decimal(38,4)"
_BOUNDS_SCHEMA = "day string, hour_bucket bigint, first_ts timestamp, last_ts timestamp"
_CLOCK_SCHEMA = "clock_end timestamp"


def start_realtime_kpi_monitor(
    spark: SparkSession,
    log: DataFrame,
    ledger: DataFrame,
    dim: DataFrame,
    stored: DataFrame,
    folder: str,
    group: str = settings.DEFAULT_GROUP,
    trigger: dict | None = None,
    send: Callable[[DataFrame], None] | None = None,
    copies: bool = True,
) -> StreamingQuery:
    """The KPI monitor.

    Reads the log from the group's stored positions (earliest where none),
    once per position. Each batch: quarantines its rejects, adds its serving
    sums per day and arrival hour to the summary state, publishes the serving
    store with 48-hour idle expiry on the log clock, and only then commits the
    group's next positions to the ledger. Every output of batch ``n`` is
    version ``n`` of its table, so a replayed batch writes the same rows again.

    ``send`` gets each batch's changes of the store (see `store_changes`), for an external copy of it, before
    the positions are committed; `functools.partial(send_changes, connect=...)` is such a function.
    """
    selected = one_per_position(records.narrow_records(offsets.unprocessed_records(log, ledger, group)), copies)
    sums_root, bounds_root, clock_root = f"{folder}/sums", f"{folder}/bounds", f"{folder}/clock"
    store_root, ledger_root, quarantine_root = f"{folder}/store", f"{folder}/ledger", f"{folder}/quarantine"
    save_sums, save_bounds, save_clock, save_store, save_ledger = (
        storage.snapshot_writer(spark, root) for root in (sums_root, bounds_root, clock_root, store_root, ledger_root)
    )

    def empty(schema: str):
        return lambda: spark.createDataFrame([], schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            facts = (
                batch.where(F.col("outcome") == "fact")
                .select(*records.FACT_COLUMNS)
                .withColumn("hour_bucket", expiry.arrival_hour())
            )
            rejects = batch.where(F.col("outcome") == "reject").select(*records.REJECT_COLUMNS)
            storage.write_snapshot(rejects, quarantine_root, batch_id)

            labelled = dimensions.label_provinces(facts, dim)
            rows = serving.family_rows(kpis.kpi_families(labelled, by=("hour_bucket",)), by=("hour_bucket",))
            rows = rows.withColumn("day", F.expr("substring(key, 3)"))
            sums = read_version_below(spark, sums_root, batch_id, empty(_SUMS_SCHEMA)).unionByName(
                expiry.hourly_serving_sums(rows)
            ).groupBy("day", "hour_bucket", "key", "field").agg(F.sum("value").cast("decimal(38,4)").alias("value"))
            bounds = read_version_below(spark, bounds_root, batch_id, empty(_BOUNDS_SCHEMA)).unionByName(
                facts.groupBy("day", "hour_bucket").agg(
                    F.min("log_ts").alias("first_ts"), F.max("log_ts").alias("last_ts")
                )
            ).groupBy("day", "hour_bucket").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
            clock = read_version_below(spark, clock_root, batch_id, empty(_CLOCK_SCHEMA)).unionByName(
                batch.agg(F.max("log_ts").alias("clock_end"))
            ).agg(F.max("clock_end").alias("clock_end"))
            sums = spark.read.parquet(save_sums(sums, batch_id))
            bounds = spark.read.parquet(save_bounds(bounds, batch_id))
            clock_end = spark.read.parquet(save_clock(clock, batch_id)).first()[0]
            if clock_end is None:
                published = _untouched_store(stored)
            else:
                published = expiry.expiring_store(sums, bounds, stored, clock_end)
            after = spark.read.parquet(save_store(published, batch_id))
            if send:
                before = read_version_below(spark, store_root, batch_id, lambda: _untouched_store(stored))
                written = _last_arrivals(bounds.join(facts.select("day").distinct(), "day", "left_semi"))
                send(diagnostics.store_changes(before, after, written))

            previous_ledger = read_version_below(spark, ledger_root, batch_id, lambda: None)
            base_ledger = ledger if previous_ledger is None else _as_stored_ledger(previous_ledger)
            save_ledger(offsets.offset_ledger_upsert(base_ledger, batch, group), batch_id)
        finally:
            batch.unpersist()

    writer = (
        selected.writeStream.outputMode("append")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(process)
    )
    return start(log.sparkSession, writer, trigger)


def _untouched_store(stored: DataFrame) -> DataFrame:
    """The stored KPIs while no record has been read: no time has passed on the log's clock."""
    return store.hash_keys_only(store.stored_values(stored)).select("key", "field", "value")


def _last_arrivals(bounds: DataFrame) -> DataFrame:
    return bounds.groupBy("day").agg(F.max("last_ts").alias("last_ts"))


def kpi_store_publish(
    spark: SparkSession,
    log_path: str,
    ledger: DataFrame,
    dim: DataFrame,
    stored: DataFrame,
    group: str = settings.DEFAULT_GROUP,
) -> DataFrame:
    """All changes that one monitor run over the available log makes to the KPIs of an external store."""
    folder = storage.new_run_folder(spark, "kpi_store_publish")
    after = realtime_kpi_monitor(spark, log_path, ledger, dim, stored, folder, group)
    bounds = storage.read_latest(spark, f"{folder}/bounds")
    if bounds is None:
        bounds = spark.createDataFrame([], _BOUNDS_SCHEMA)
    return diagnostics.store_changes(_untouched_store(stored), after, _last_arrivals(bounds))


def _as_stored_ledger(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("topic").alias("topicName"),
        F.col("partition").alias("partitionId"),
        F.col("next_offset").alias("offset"),
        F.col("group_id").alias("groupId"),
    )


def realtime_kpi_monitor(
    spark: SparkSession,
    log_path: str,
    ledger: DataFrame,
    dim: DataFrame,
    stored: DataFrame,
    folder: str | None = None,
    group: str = settings.DEFAULT_GROUP,
) -> DataFrame:
    folder = folder or storage.new_run_folder(spark, "realtime_kpi_monitor")
    run_to_end(start_realtime_kpi_monitor(spark, log_stream(spark, log_path), ledger, dim, stored, folder, group))
    result = storage.read_latest(spark, f"{folder}/store")
    if result is None:
        return _untouched_store(stored)
    return result.select("key", "field", "value")


def read_monitor_ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    return storage.read_latest(spark, f"{folder}/ledger")



def read_monitor_quarantine(spark: SparkSession, folder: str) -> DataFrame | None:
    """The rejects of all batches."""
    paths = storage.complete_versions(spark, f"{folder}/quarantine").values()
    return spark.read.parquet(*paths) if paths else None


_ALERTS_SCHEMA = "province string, raised_at timestamp, cleared_at timestamp, failures bigint"


def start_outage_alerts(
    log: DataFrame, dim: DataFrame, folder: str, silence: timedelta = outages.SILENCE, trigger: dict | None = None, copies: bool = True
) -> StreamingQuery:
    """Alerts for provinces without a success for longer than ``silence``, in the table ``<folder>/alerts``.

    Every batch moves the clock that all provinces share, so an alert is raised when its time comes, whether or
    not the province itself sends anything. Version ``n`` of the table holds all alerts after batch ``n``: a
    restart finds the state of the last batch, and a replayed batch writes the same alerts again.
    """
    spark = log.sparkSession
    roots = [f"{folder}/{name}" for name in ("quiet", "clock", "alerts")]
    save_state, save_clock, save_alerts = (storage.snapshot_writer(spark, root) for root in roots)
    columns = ["log_ts", "outcome", "province_code", "success"]
    read = one_per_position(records.narrow_records(log).select(*records.POSITION, *columns), copies)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            before = [
                read_version_below(spark, root, batch_id, lambda schema=schema: spark.createDataFrame([], schema))
                for root, schema in zip(roots, (outages.STATE_SCHEMA, _CLOCK_SCHEMA), strict=False)
            ]
            facts = dimensions.label_provinces(batch.where("outcome = 'fact'"), dim)
            state = spark.read.parquet(save_state(outages.add_to_quiet_state(before[0], facts, silence), batch_id))
            clock = before[1].unionByName(batch.select(F.col("log_ts").alias("clock_end"))).agg(F.max("clock_end").alias("clock_end"))
            clock = spark.read.parquet(save_clock(clock, batch_id))
            save_alerts(outages.outage_alerts(state, clock, silence), batch_id)
        finally:
            batch.unpersist()

    writer = read.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(process)
    return start(spark, writer, trigger)


def outage_alerts(spark: SparkSession, log_path: str, dim: DataFrame, folder: str | None = None, silence: timedelta = outages.SILENCE) -> DataFrame:
    folder = folder or storage.new_run_folder(spark, "outage_alerts")
    run_to_end(start_outage_alerts(log_stream(spark, log_path), dim, folder, silence))
    alerts = storage.read_latest(spark, f"{folder}/alerts")
    return spark.createDataFrame([], _ALERTS_SCHEMA) if alerts is None else alerts
