"""Daily figures that can be combined to longer periods, and daily KPIs as earlier reports showed them."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topwatch.operators.records import POSITION, classify, one_per_position

#: Lengths in days of the periods that are reported.
PERIODS = (1, 7, 30)
#: Size of the sketches: numbers of customers are about 0.8 % off, places of quantiles less than 0.1 %.
CUSTOMER_BITS, LATENCY_SIZE = 14, 8192


def daily_summaries(log: DataFrame) -> DataFrame:
    """Per day with a successful order: `orders`, and sketches of its `customers` and its `latencies`."""
    facts = one_per_position(
        classify(log, also=("userId",)).where("outcome = 'fact' AND success = 1").select(*POSITION, "day", "userId", "cost_ms")
    )
    return facts.groupBy("day").agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg("userId", CUSTOMER_BITS).alias("customers"),
        F.kll_sketch_agg_bigint("cost_ms", LATENCY_SIZE).alias("latencies"),
    )


def period_report(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Orders, customers and latency percentiles of the periods that end on each day of `summaries`.

    A customer who comes on several days counts once, and percentiles are those of the whole period, since
    sketches of days are merged instead of their results.
    """
    date = F.to_date("day", "yyyyMMdd")
    lengths = F.array(*map(F.lit, periods))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("ahead")
    spread = summaries.select("*", ahead).withColumn("last", F.date_add(date, F.col("ahead")))
    ends = summaries.select(date.alias("last"), F.col("day").alias("end"))
    parts = spread.join(ends, "last").withColumn("period_days", F.explode(F.filter(lengths, lambda n: n > F.col("ahead"))))
    merged = parts.groupBy(F.col("end").alias("day"), "period_days").agg(
        F.sum("orders").alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        F.kll_merge_agg_bigint("latencies", LATENCY_SIZE).alias("latencies"),
    )
    places = F.kll_sketch_get_quantile_bigint("latencies", F.array(*map(F.lit, (0.5, 0.95, 0.99))))
    found = merged.withColumn("p", places)
    return found.select("day", "period_days", "orders", "customers", *(F.col("p")[i].alias(c) for i, c in enumerate(("p50_ms", "p95_ms", "p99_ms"))))


def kpi_daily_versions(facts: DataFrame) -> DataFrame:
    """The daily KPIs as each hourly report showed them, from `valid_from` to before `valid_to`.

    A report covers what was logged before its full hour (UTC). A day has a new version only when facts were
    added. Facts are summed per day and report first, so running sums pass over few rows.
    """
    hour = F.floor(F.unix_seconds("log_ts") / 3600)
    added = facts.groupBy("day", F.timestamp_seconds((hour + 1) * 3600).alias("valid_from")).agg(
        F.count("*").alias("total"), *(F.sum(c).alias(c) for c in ("success", "money", "cost_ms"))
    )
    order = Window.partitionBy("day").orderBy("valid_from")
    kinds = {"total": "bigint", "success": "bigint", "money": "double", "cost_ms": "bigint"}
    return added.select(
        "day", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), *(F.sum(c).over(order).cast(kind).alias(c) for c, kind in kinds.items())
    )


def kpi_daily_at(versions: DataFrame, time: datetime) -> DataFrame:
    """The daily KPIs of all days as a reader saw them at `time`."""
    seen = (F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time)))
    return versions.where(seen).select("day", "total", "success", "money", "cost_ms")
