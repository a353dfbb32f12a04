"""Outages: provinces without a successful top-up for longer than a time of silence, on the log's own clock.

What is known of a province is kept as quiet state, `STATE_SCHEMA`: spans of successes that never fell silent
(`failures` is 0), and the numbers of failures at moments outside these spans. Spans only grow as records arrive, in
whatever order, so failures within them can be forgotten: the state holds little more than the outages.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE_SCHEMA = "province string, start timestamp, end timestamp, failures bigint"
SILENCE = timedelta(minutes=30)


def _interval(silence: timedelta):
    return F.expr(f"INTERVAL {int(silence.total_seconds() * 1_000_000) / 1_000_000:.6f} SECONDS")


def add_to_quiet_state(state: DataFrame, labelled_facts: DataFrame, silence: timedelta = SILENCE) -> DataFrame:
    """The state after further facts (`province`, `log_ts`, `success`), each given once.

    Successes within one stretch of the length of the silence belong together, so facts are reduced to
    the first and last of each such stretch before a province's spans are put in order.
    """
    stretch = F.floor(F.unix_micros("log_ts") / F.lit(int(silence.total_seconds() * 1_000_000)))
    succeeded = labelled_facts.where("success = 1").groupBy("province", stretch).agg(F.min("log_ts").alias("start"), F.max("log_ts").alias("end"))
    spans = state.where("failures = 0").select("province", "start", "end").unionByName(succeeded.select("province", "start", "end"))
    order = Window.partitionBy("province").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("fresh", F.coalesce((F.col("start") > reached + _interval(silence)).cast("int"), F.lit(0)))
    spans = spans.withColumn("span", F.sum("fresh").over(order)).groupBy("province", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))

    failed = labelled_facts.where("success = 0").groupBy("province", F.col("log_ts").alias("start")).agg(F.count("*").alias("failures"))
    failed = state.where("failures > 0").select("province", "start", "failures").unionByName(failed)
    failed = failed.groupBy("province", "start").agg(F.sum("failures").alias("failures"))
    known = spans.groupBy("province").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    inside = F.exists("spans", lambda s: (s["start"] <= F.col("start")) & (F.col("start") < s["end"]))
    outside = failed.join(known, "province", "left").where(~F.coalesce(inside, F.lit(False)))
    return spans.select("province", "start", "end", F.lit(0).cast("bigint").alias("failures")).unionByName(
        outside.select("province", "start", F.col("start").alias("end"), "failures")
    )


def outage_alerts(state: DataFrame, clock: DataFrame, silence: timedelta = SILENCE) -> DataFrame:
    """`province`, `raised_at`, `cleared_at`, `failures` of every outage that the state shows.

    A province's timer starts at its first fact and at each success. An alert is raised once more than the silence
    has passed since, on the clock (`clock_end`, one row) that all provinces share, and cleared by the next success.
    """
    first = state.groupBy("province").agg(F.min("start").alias("start"))
    begun = state.where("failures > 0").join(first, ["province", "start"], "left_semi").select("province", F.col("start").alias("began"), "start")
    spans = state.where("failures = 0").select("province", F.col("end").alias("began"), "start")
    order = Window.partitionBy("province").orderBy("start", F.col("began").desc())
    timers = begun.unionByName(spans).select("province", "began", F.lead("start").over(order).alias("cleared_at"))
    # a first failure at the moment of the first success starts no timer of its own
    late = timers.where("cleared_at IS NULL OR cleared_at > began").join(clock.hint("broadcast"))
    late = late.where(F.coalesce("cleared_at", "clock_end") > F.col("began") + _interval(silence))
    failed = state.where("failures > 0").select(F.col("province").alias("of"), F.col("start").alias("at"), "failures")
    during = (F.col("province") == F.col("of")) & (F.col("at") >= F.col("began")) & (F.col("cleared_at").isNull() | (F.col("at") < F.col("cleared_at")))
    return (
        late.join(failed, during, "left")
        .groupBy("province", (F.col("began") + _interval(silence)).alias("raised_at"), "cleared_at")
        .agg(F.coalesce(F.sum("failures"), F.lit(0)).alias("failures"))
    )
