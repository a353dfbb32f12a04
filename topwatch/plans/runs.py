"""Jobs that write tables, and the streaming jobs, over a folder of tables.

Each takes ``(spark, tables_dir)``, writes its output under a fresh run folder
inside the shared checkpoint folder, and returns the resulting table.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topwatch import settings
from topwatch.operators import dimensions, history, kpis, offsets, records, serving, store, wordcount
from topwatch.plans import storage
from topwatch.plans.batch import FAMILY_INPUTS, latest_arrival
from topwatch.plans.tables import Tables
from topwatch.streaming import jobs


def serving_upsert_run(
    stored: DataFrame, new_rows: DataFrame, written_at: datetime, store_root: str, version: int
) -> str:
    """Write the store after an upsert as snapshot ``version`` of ``store_root``."""
    result = store.serving_upsert(stored, new_rows, written_at).select(
        "key", "field", F.col("value").cast("string").alias("value"), "expire_at"
    )
    return storage.write_snapshot(result, store_root, version)


def serving_upsert(spark: SparkSession, tables_dir: str, written_at: datetime | None = None) -> DataFrame:
    """The serving store after writing the KPIs of the whole log.

    ``written_at`` defaults to the latest arrival in the log.
    """
    t = Tables(spark, tables_dir)
    log = t.recharge_log()
    at = written_at or latest_arrival(log)
    facts = dimensions.label_provinces(records.recharge_facts(log, FAMILY_INPUTS), t.province_dim())
    rows = serving.family_rows(kpis.kpi_families(facts))
    root = f"{storage.new_run_folder(spark, 'serving_upsert')}/store"
    path = serving_upsert_run(t.kpi_store(), rows, at, root, 1)
    return spark.read.parquet(path).select(
        "key", "field", F.col("value").cast("double").alias("value"), "expire_at"
    )


def wordcount_maintenance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the requested edits and leave the result as a new table snapshot."""
    t = Tables(spark, tables_dir)
    root = f"{storage.new_run_folder(spark, 'wordcount_maintenance_job')}/wordcount"
    path = storage.write_snapshot(wordcount.wordcount_maintenance(t.wordcount(), t.wordcount_edits()), root, 1)
    return spark.read.parquet(path).select("words", "count")


def incremental_kpi_step(
    log: DataFrame,
    ledger: DataFrame,
    stored: DataFrame,
    dim: DataFrame,
    folder: str,
    group: str = settings.DEFAULT_GROUP,
    version: int = 1,
) -> dict[str, str]:
    """One incremental run: add the records after ``group``'s stored positions
    to the stored A- to D- totals, quarantine the rejects, then advance the
    group's positions. Writes version ``version`` of ``<folder>/records`` (the
    parsed log), ``<folder>/store``, ``<folder>/quarantine`` and
    ``<folder>/ledger``, in that order, so the positions move only once the
    totals are stored. The next run starts from `last_incremental_state`."""
    attempt = uuid.uuid4().hex
    selected = offsets.unprocessed_records(log, ledger, group)
    parsed = storage.write_snapshot(records.usable_records(selected), f"{folder}/records", version, attempt)
    usable = log.sparkSession.read.schema(records.USABLE_SCHEMA).parquet(parsed)
    facts, rejects = records.facts_of(usable), records.rejects_of(usable)
    rows = serving.family_rows(kpis.kpi_families(dimensions.label_provinces(facts, dim)))
    totals = store.add_to_stored(store.hash_keys_only(stored), rows).select(
        "key", "field", F.col("value").cast("string").alias("value"), F.lit(None).cast("timestamp").alias("expire_at")
    )
    paths = {
        "store": storage.write_snapshot(totals, f"{folder}/store", version, attempt),
        "quarantine": storage.write_snapshot(rejects, f"{folder}/quarantine", version, attempt),
    }
    new_ledger = offsets.offset_ledger_upsert(ledger, selected, group).select(
        F.col("topic").alias("topicName"),
        F.col("partition").alias("partitionId"),
        F.col("next_offset").alias("offset"),
        F.col("group_id").alias("groupId"),
    )
    paths["ledger"] = storage.write_snapshot(new_ledger, f"{folder}/ledger", version, attempt)
    return paths


def last_incremental_state(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame] | None:
    """Totals and positions left by the last incremental run in ``folder`` that finished, or None.

    Both are of the same attempt: totals of a run that broke off before it stored its positions are not read.
    """
    positions = storage.latest_path(spark, f"{folder}/ledger")
    if positions is None:
        return None
    totals = f"{folder}/store/{'/'.join(positions.split('/')[-2:])}"
    return spark.read.parquet(totals), spark.read.parquet(positions)


def incremental_kpi_run(spark: SparkSession, tables_dir: str, group: str = settings.DEFAULT_GROUP) -> DataFrame:
    """Stored KPI totals plus the group's unprocessed records, as a batch run."""
    t = Tables(spark, tables_dir)
    folder = storage.new_run_folder(spark, "incremental_kpi_run")
    paths = incremental_kpi_step(t.recharge_log(), t.offset_ledger(), t.kpi_store(), t.province_dim(), folder, group)
    return spark.read.parquet(paths["store"]).select("key", "field", F.col("value").cast("double").alias("value"))


def period_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and latency percentiles of the last 1, 7 and 30 days, from a table of daily summaries."""
    root = f"{storage.new_run_folder(spark, 'period_report')}/summaries"
    path = storage.write_snapshot(history.daily_summaries(Tables(spark, tables_dir).recharge_log()), root, 1)
    return history.period_report(spark.read.parquet(path))


def kpi_daily_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hourly version of the daily KPIs, written as a table; `history.kpi_daily_at` reads it at a given time."""
    facts = records.recharge_facts(Tables(spark, tables_dir).recharge_log(), ("log_ts", "day", "success", "money", "cost_ms"))
    root = f"{storage.new_run_folder(spark, 'kpi_daily_versions')}/versions"
    return spark.read.parquet(storage.write_snapshot(history.kpi_daily_versions(facts), root, 1))


def log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log into a raw table, one row per position."""
    return jobs.log_ingest(spark, Tables(spark, tables_dir).path("recharge_log"))


def facts_stream_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log into the fact table (and the quarantine)."""
    return jobs.facts_stream_write(spark, Tables(spark, tables_dir).path("recharge_log"))


def stream_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four KPI families as running totals of one streaming read."""
    t = Tables(spark, tables_dir)
    return jobs.stream_kpis(spark, t.path("recharge_log"), t.province_dim())


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming minute KPIs that accept records however late."""
    return jobs.late_rows(spark, Tables(spark, tables_dir).path("recharge_log"))


def daily_success_counter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-day success counters added to the stored counters."""
    t = Tables(spark, tables_dir)
    return jobs.daily_success_counter_job(spark, t.path("recharge_log"), t.kpi_store())


def realtime_kpi_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming KPI monitor, resumed from the default group's positions."""
    t = Tables(spark, tables_dir)
    return jobs.realtime_kpi_monitor(
        spark, t.path("recharge_log"), t.offset_ledger(), t.province_dim(), t.kpi_store()
    )


def kpi_store_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a run of the KPI monitor sets, deletes and renews in an external key-value store."""
    t = Tables(spark, tables_dir)
    return jobs.kpi_store_publish(
        spark, t.path("recharge_log"), t.offset_ledger(), t.province_dim(), t.kpi_store()
    )


def outage_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provinces without a successful top-up for 30 minutes, found while the log is read."""
    t = Tables(spark, tables_dir)
    return jobs.outage_alerts(spark, t.path("recharge_log"), t.province_dim())
