"""Batch jobs over a folder of tables: each takes ``(spark, tables_dir)`` and
returns the result as a DataFrame.

The folder holds the tables as ``<name>.parquet``: ``recharge_log``,
``province_dim``, ``offset_ledger``, ``kpi_store``, ``wordcount`` and
``wordcount_edits``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topwatch import settings
from topwatch.operators import (
    diagnostics,
    dimensions,
    expiry,
    kpis,
    log_profile,
    offsets,
    records,
    serving,
    store,
    trends,
    wordcount,
)
from topwatch.plans.tables import Tables


FAMILY_INPUTS = ("day", "hour", "minute", "province_code", "success", "money", "cost_ms")


def _facts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Facts with only the named columns besides their position."""
    return records.recharge_facts(Tables(spark, tables_dir).recharge_log(), columns)


def _labelled_facts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return dimensions.label_provinces(_facts(spark, tables_dir, *columns), Tables(spark, tables_dir).province_dim())


def recharge_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated fact rows of the whole log."""
    return records.recharge_facts(Tables(spark, tables_dir).recharge_log())


def recharge_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records of the whole log, with the first failing check."""
    return records.recharge_rejects(Tables(spark, tables_dir).recharge_log())


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.json_decode(Tables(spark, tables_dir).recharge_log())


def service_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.service_filter(Tables(spark, tables_dir).recharge_log())


def fee_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.fee_cast(Tables(spark, tables_dir).recharge_log())


def time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.time_buckets(Tables(spark, tables_dir).recharge_log())


def latency_ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.latency_ms(Tables(spark, tables_dir).recharge_log())


def success_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.success_measures(_facts(spark, tables_dir, "success", "money", "cost_ms"))


def province_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.province_dimension(Tables(spark, tables_dir).province_dim())


def province_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dimensions.province_lookup(records.recharge_facts(t.recharge_log(), ("province_code",)), t.province_dim())


def kpi_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_daily(_facts(spark, tables_dir, "day", "success", "money", "cost_ms"))


def kpi_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_hourly(_facts(spark, tables_dir, "day", "hour", "success"))


def kpi_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_province(_labelled_facts(spark, tables_dir, "day", "province_code", "success"))


def kpi_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_minute(_facts(spark, tables_dir, "day", "hour", "minute", "success", "money"))


def daily_success_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_success_count(_facts(spark, tables_dir, "day", "success"))


def daily_success_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_success_money(_facts(spark, tables_dir, "day", "money"))


def daily_success_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_success_latency(_facts(spark, tables_dir, "day", "cost_ms"))


def order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.order_count(_facts(spark, tables_dir))


def kv_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.kv_daily(kpis.kpi_daily(_facts(spark, tables_dir, "day", "success", "money", "cost_ms")))


def kv_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.kv_hourly(kpis.kpi_hourly(_facts(spark, tables_dir, "day", "hour", "success")))


def kv_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.kv_province(kpis.kpi_province(_labelled_facts(spark, tables_dir, "day", "province_code", "success")))


def kv_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.kv_minute(kpis.kpi_minute(_facts(spark, tables_dir, "day", "hour", "minute", "success", "money")))


def kv_day_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.kv_day_counter(kpis.daily_success_count(_facts(spark, tables_dir, "day", "success")))


def kv_serving_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows of all four families, computed in one pass."""
    return serving.family_rows(kpis.kpi_families(_labelled_facts(spark, tables_dir, *FAMILY_INPUTS)))


def batch_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range of each partition over the whole log, before any parsing."""
    return offsets.batch_offset_ranges(Tables(spark, tables_dir).recharge_log())


def offset_ledger_scan(spark: SparkSession, tables_dir: str, group: str = settings.DEFAULT_GROUP) -> DataFrame:
    return offsets.offset_ledger_scan(Tables(spark, tables_dir).offset_ledger(), group)


def resume_from_offsets(spark: SparkSession, tables_dir: str, group: str = settings.DEFAULT_GROUP) -> DataFrame:
    t = Tables(spark, tables_dir)
    return offsets.resume_from_offsets(t.recharge_log(), t.offset_ledger(), group)


def offset_ledger_upsert(spark: SparkSession, tables_dir: str, group: str = settings.DEFAULT_GROUP) -> DataFrame:
    """The ledger after storing the positions of the group's unprocessed records."""
    t = Tables(spark, tables_dir)
    ledger = t.offset_ledger()
    batch_log = offsets.unprocessed_records(t.recharge_log(), ledger, group)
    return offsets.offset_ledger_upsert(ledger, batch_log, group)


def wordcount_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount.wordcount_scan(Tables(spark, tables_dir).wordcount())


def wordcount_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return wordcount.wordcount_append(t.wordcount(), t.wordcount_edits())


def wordcount_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return wordcount.wordcount_delete(t.wordcount(), t.wordcount_edits())


def latest_arrival(log: DataFrame) -> datetime | None:
    """Greatest arrival time of a log: one scalar brought to the driver."""
    return log.agg(F.max("log_ts")).first()[0]


def idle_expiry(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Daily KPIs live at ``as_of`` (by default the latest arrival in the log)."""
    log = Tables(spark, tables_dir).recharge_log()
    at = as_of or latest_arrival(log)
    return expiry.idle_expiry(records.recharge_facts(log, ("log_ts", "day", "success", "money", "cost_ms")), at)


def _totals_of_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows of the four families and the day counters, from one pass over the log."""
    rows = kv_serving_rows(spark, tables_dir).select("key", "field", F.col("value").cast("double").alias("value"))
    # A day's counter is its success total under another key, so the log is read once for both.
    counter = F.struct(
        F.concat(F.lit(f"{settings.COUNTER_PREFIX}-"), F.expr("substring(key, 3)")).alias("key"),
        F.lit(None).cast("string").alias("field"),
        "value",
    )
    daily = F.col("key").startswith(settings.DAILY_KEY_PREFIX) & (F.col("field") == "success")
    own = F.struct("key", "field", "value")
    return rows.select(F.inline(F.when(daily, F.array(own, counter)).otherwise(F.array(own))))


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored KPI and counter totals plus the sums of the whole log as one batch."""
    return store.add_to_stored(Tables(spark, tables_dir).kpi_store(), _totals_of_log(spark, tables_dir))


def kpi_store_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored KPI beside its value recomputed from the log."""
    return diagnostics.store_audit(Tables(spark, tables_dir).kpi_store(), _totals_of_log(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group is behind in each log partition."""
    t = Tables(spark, tables_dir)
    return offsets.consumer_lag(t.recharge_log(), t.offset_ledger())


def resent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that were logged more than once, and by how much they inflate the daily KPIs."""
    return diagnostics.resent_orders(Tables(spark, tables_dir).recharge_log())


def failure_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed orders per day, province and result code."""
    t = Tables(spark, tables_dir)
    return diagnostics.failure_codes(t.recharge_log(), t.province_dim())


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages: periods in which every order of a province failed."""
    t = Tables(spark, tables_dir)
    return diagnostics.failure_streaks(t.recharge_log(), t.province_dim())


def kpi_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four KPI families by day, hour, province and minute from one pass over the log."""
    return kpis.kpi_families(_labelled_facts(spark, tables_dir, *FAMILY_INPUTS)).withColumn("money", F.col("money").cast("double"))


def kpi_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order volume and success rate per day and province, to see where orders fail."""
    return kpis.kpi_success_rate(_labelled_facts(spark, tables_dir, "day", "province_code", "success"))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing times per day and hour for alerting."""
    return kpis.latency_percentiles(_facts(spark, tables_dir, "day", "hour", "success", "cost_ms"))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records missing from the log, and between which times they were lost."""
    return offsets.offset_gaps(Tables(spark, tables_dir).recharge_log())


def log_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types of each log topic, and since when they occur."""
    return log_profile.log_field_profile(Tables(spark, tables_dir).recharge_log())


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a province had unusually many or few orders."""
    return trends.volume_anomalies(_labelled_facts(spark, tables_dir, "day", "hour", "province_code"))


def latency_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when top-ups of a province have been lastingly slower or faster."""
    return trends.latency_shifts(_labelled_facts(spark, tables_dir, "day", "hour", "province_code", "success", "cost_ms"))
