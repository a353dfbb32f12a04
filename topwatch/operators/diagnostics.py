"""Why orders fail, which were logged twice, and whether the stored KPIs still agree with the log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topwatch import settings
from topwatch.operators.dimensions import label_provinces
from topwatch.operators.records import POSITION, classify, one_per_position
from topwatch.operators.store import stored_values

#: Sums of money differ by less than this when only floating-point noise separates them.
NOISE = 0.00005


def _facts_with(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Facts of the log, one per position, with only the given columns of the classified records."""
    return one_per_position(classify(log).where("outcome = 'fact'").select(*POSITION, *columns))


def resent_orders(log: DataFrame) -> DataFrame:
    """Orders whose request id stands at two or more log positions, and what the extra records add to a day.

    Every fact but one is in excess. Of the successful ones the first to arrive is genuine, so only the
    others count towards `excess_success`, `excess_money` and `excess_cost_ms`.
    """
    facts = _facts_with(log, "log_ts", F.col("requestId").alias("request_id"), "success", "money", "cost_ms")
    succeeded = F.col("success") == 1
    arrival = F.struct("log_ts", *POSITION)
    orders = facts.groupBy("request_id").agg(
        (F.count("*") - 1).alias("excess_total"),
        F.greatest(F.sum("success") - 1, F.lit(0)).cast("bigint").alias("excess_success"),
        F.sum("money").alias("money"),
        F.sum("cost_ms").alias("cost_ms"),
        F.min(F.when(succeeded, F.struct(arrival.alias("arrival"), "money", "cost_ms"))).alias("genuine"),
    )
    return orders.where("excess_total > 0").select(
        "request_id",
        F.substring("request_id", 1, 8).alias("day"),
        "excess_total",
        "excess_success",
        F.coalesce(F.col("money") - F.col("genuine.money"), F.lit(0)).cast("double").alias("excess_money"),
        F.coalesce(F.col("cost_ms") - F.col("genuine.cost_ms"), F.lit(0)).cast("bigint").alias("excess_cost_ms"),
    )


def failure_codes(log: DataFrame, dim: DataFrame) -> DataFrame:
    """Failed orders per day, province and result code, the code exactly as it was logged."""
    failed = _facts_with(log, "day", "province_code", F.col("bussinessRst").alias("result_code"), "success").where("success = 0")
    counts = failed.groupBy("day", "province_code", "result_code").agg(F.count("*").alias("orders"))
    return label_provinces(counts, dim).groupBy("day", "province", "result_code").agg(F.sum("orders").alias("orders"))


def failure_streaks(log: DataFrame, dim: DataFrame) -> DataFrame:
    """Periods in which all orders of a province failed: `first_start`, `last_start`, `orders`, `recovered_start`.

    Orders follow one another by start time, successes first where times are equal. No task ever sorts a
    whole province: each minute is cut into streaks by itself, and the first and last success of the other
    minutes then tell which of these streaks belong together.
    """
    facts = _facts_with(log, F.substring("requestId", 1, 17).alias("start"), "province_code", "success")
    counts = facts.groupBy("province_code", "start").agg(
        F.sum("success").alias("successes"), (F.count("*") - F.sum("success")).alias("orders")
    )
    moments = (
        label_provinces(counts, dim)
        .groupBy("province", F.substring("start", 1, 12).alias("minute"), "start")
        .agg(F.sum("orders").alias("orders"), F.when(F.sum("successes") > 0, F.col("start")).alias("success"))
    )
    in_minute = Window.partitionBy("province", "minute").orderBy("start")
    so_far = in_minute.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_come = Window.partitionBy("province", "minute").orderBy(F.desc("start")).rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        moments.withColumn("since", F.max("success").over(so_far))
        .withColumn("until", F.min("success").over(to_come))
        .groupBy("province", "minute", "since", "until")
        .agg(
            F.min(F.when(F.col("orders") > 0, F.col("start"))).alias("first_start"),
            F.max(F.when(F.col("orders") > 0, F.col("start"))).alias("last_start"),
            F.sum("orders").alias("orders"),
            F.min("success").alias("first_success"),
            F.max("success").alias("last_success"),
        )
    )
    minutes = parts.groupBy("province", "minute").agg(F.min("first_success").alias("first"), F.max("last_success").alias("last"))
    earlier, later = (
        Window.partitionBy("province").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("minute"), F.desc("minute"))
    )
    around = minutes.select(
        "province", "minute", F.max("last").over(earlier).alias("before"), F.min("first").over(later).alias("after")
    )
    return (
        parts.where("orders > 0")
        .join(around, ["province", "minute"])
        .groupBy("province", F.coalesce("since", "before").alias("since"), F.coalesce("until", "after").alias("recovered_start"))
        .agg(F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start"), F.sum("orders").alias("orders"))
        .select("province", "first_start", "last_start", "orders", "recovered_start")
    )


def store_audit(store: DataFrame, computed: DataFrame) -> DataFrame:
    """Every `(key, field)` of the store or of `computed` (`key`, `field`, `value`) with both values and a `status`.

    Shows totals that a replayed or half-written batch has corrupted. Expired rows of the store count too.
    """
    nothing = F.lit(None).cast("double")
    held = stored_values(store).select("key", "field", F.col("value").alias("stored"), nothing.alias("computed"), F.lit(1).alias("side"))
    found = computed.select("key", "field", nothing.alias("stored"), F.col("value").cast("double").alias("computed"), F.lit(2).alias("side"))
    both = held.unionByName(found).groupBy("key", "field").agg(
        F.max("stored").alias("stored"), F.max("computed").alias("computed"), F.min("side").alias("least"), F.max("side").alias("most")
    )
    status = (
        F.when(F.col("least") == 2, "missing_in_store")
        .when(F.col("stored").isNull(), "not_a_number")
        .when(F.col("most") == 1, "missing_in_log")
        .when(F.abs(F.col("stored") - F.col("computed")) < NOISE, "equal")
        .otherwise("different")
    )
    return both.select("key", "field", "stored", "computed", status.alias("status"))


def store_changes(before: DataFrame, after: DataFrame, written_days: DataFrame) -> DataFrame:
    """What turns the store `before` into `after`: `key`, `field`, `action`, `value`, `expire_at`.

    `written_days` (`day`, `last_ts`) names the days with new facts and their last arrival. All fields of
    their keys are `set` to absolute values and expire 48 hours later; fields that are gone are a `delete`.
    Keys that were not written and stay give no row. Applying the rows again changes nothing.
    """
    expires = F.col("last_ts") + F.expr(f"INTERVAL {int(settings.IDLE_TIMEOUT.total_seconds())} SECONDS")
    sets = (
        after.withColumn("day", F.expr("substring(key, 3)"))
        .join(written_days, "day")
        .select("key", "field", F.lit("set").alias("action"), "value", expires.alias("expire_at"))
    )
    gone = before.select("key", "field").distinct().join(after.select("key", "field"), ["key", "field"], "left_anti")
    return sets.unionByName(gone.withColumn("action", F.lit("delete")), allowMissingColumns=True)
