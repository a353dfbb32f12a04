"""KPI aggregations over recharge facts.

Every KPI is a partial plus final hash aggregation: each task sums its own
rows before the shuffle, so a hot day, hour or province costs no more than
any other. A bucket with only failures keeps its row with zero successes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _total() -> Column:
    return F.count(F.lit(1)).alias("total")


def _success() -> Column:
    return F.sum("success").cast("bigint").alias("success")


def _money() -> Column:
    return F.sum("money").cast("double").alias("money")


def _cost() -> Column:
    return F.sum("cost_ms").cast("bigint").alias("cost_ms")


def kpi_daily(facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per day: orders, successful orders, successful amount, summed latency."""
    return facts.groupBy(*by, "day").agg(_total(), _success(), _money(), _cost())


def kpi_hourly(facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per day and hour of the request: orders and successful orders."""
    return facts.groupBy(*by, "day", "hour").agg(_total(), _success())


def kpi_province(labelled_facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per day and province label: successful orders (0 for failure-only labels)."""
    return labelled_facts.groupBy(*by, "day", "province").agg(_success())


def kpi_minute(facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per day, hour and minute of the request: successes and their amount."""
    return facts.groupBy(*by, "day", "hour", "minute").agg(_success(), _money())


def daily_success_count(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day").agg(_success())


def daily_success_money(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day").agg(_money())


def daily_success_latency(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day").agg(_cost())


def order_count(facts: DataFrame) -> DataFrame:
    """Number of orders over all days: exactly one row, 0 for no facts."""
    return facts.agg(_total())


def kpi_success_rate(labelled_facts: DataFrame) -> DataFrame:
    """Orders and success rate per day and province, provinces ranked by their share of failures.

    Rank 1 has the greatest share of its day; equal shares get equal ranks.
    """
    sums = labelled_facts.groupBy("day", "province").agg(_total(), F.sum("success").cast("bigint").alias("success"))
    failed = (F.col("total") - F.col("success")) / F.col("total")
    return sums.select(
        "*",
        (F.col("success") / F.col("total")).alias("success_rate"),
        F.rank().over(Window.partitionBy("day").orderBy(failed.desc())).alias("failure_rank"),
    )


def latency_percentiles(facts: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile of the latency of successful orders per day and hour.

    Each is a latency that occurs, at most a ten-thousandth of the orders away from its exact place.
    """
    places = F.percentile_approx("cost_ms", [0.5, 0.95, 0.99], 10_000)
    found = facts.where("success = 1").groupBy("day", "hour").agg(places.alias("p"))
    return found.select("day", "hour", *(F.col("p")[i].alias(name) for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))))


FAMILY_COLUMNS = ["family", "day", "hour", "minute", "province", "total", "success", "money", "cost_ms"]


def kpi_families(labelled_facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """All four KPI families from one pass over the facts.

    The facts are summed by all keys first, so that only these few sums are
    copied for the four families. A stream allows one aggregation only and
    copies its facts instead. ``family`` names the grain (``day``, ``hour``, ``province``
    or ``minute``); grouping columns outside the grain and measures the family
    does not publish are NULL. ``money`` stays an exact decimal here.
    """
    keys = [*by, "day", "hour", "minute", "province"]
    sets = [
        [*by, "day"],
        [*by, "day", "hour"],
        [*by, "day", "province"],
        [*by, "day", "hour", "minute"],
    ]
    if labelled_facts.isStreaming:
        sums = labelled_facts.withColumn("orders", F.lit(1))
    else:
        sums = labelled_facts.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("orders"), *(F.sum(c).alias(c) for c in ("success", "money", "cost_ms"))
        )
    agg = sums.groupingSets(sets, *keys).agg(
        F.sum("orders").alias("total"),
        F.sum("success").cast("bigint").alias("success"),
        F.sum("money").cast("decimal(28,4)").alias("money"),
        F.sum("cost_ms").cast("bigint").alias("cost_ms"),
        F.grouping("hour").alias("g_hour"),
        F.grouping("minute").alias("g_minute"),
        F.grouping("province").alias("g_province"),
    )
    family = (
        F.when(F.col("g_province") == 0, F.lit("province"))
        .when(F.col("g_minute") == 0, F.lit("minute"))
        .when(F.col("g_hour") == 0, F.lit("hour"))
        .otherwise(F.lit("day"))
    )
    f = F.col("family")
    return agg.withColumn("family", family).select(
        *by,
        "family",
        "day",
        "hour",
        "minute",
        "province",
        F.when(f.isin("day", "hour"), F.col("total")).alias("total"),
        "success",
        F.when(f.isin("day", "minute"), F.col("money")).alias("money"),
        F.when(f == "day", F.col("cost_ms")).alias("cost_ms"),
    )
