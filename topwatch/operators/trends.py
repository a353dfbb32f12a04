"""Hours that stand out from the usual, and moments at which latencies changed for good."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Scores beyond which an hour is unusual.
UNUSUAL = 3.0
#: Hours of the shortest stretch between two changes of latency.
SHORTEST_STRETCH = 24


def volume_anomalies(labelled_facts: DataFrame) -> DataFrame:
    """Hours with unusually many or few orders of a province: `orders`, the usual number and a `score`.

    Usual is the median of the same hour over all days of the log, hours without orders included. The score is
    the difference from it in units of the usual spread: the greatest of 1, the root of the median, and 1.5 times
    the median difference. Facts are counted first; only these counts, one per province, day and hour, are compared.
    """
    counts = labelled_facts.groupBy("province", "day", "hour").agg(F.count("*").alias("orders"))
    # a calendar's worth of days, and a row for each hour of each, so that empty hours are judged too
    days = sorted(row.day for row in counts.select("day").distinct().collect())
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))
    grid = counts.select("province").distinct().withColumn("day", F.explode(F.lit(days).cast("array<string>"))).withColumn("hour", F.explode(hours))
    judged = grid.join(counts, ["province", "day", "hour"], "left").fillna(0, ["orders"])

    same_hour = Window.partitionBy("province", "hour")
    judged = judged.withColumn("expected", F.median("orders").over(same_hour))
    judged = judged.withColumn("typical", F.median(F.abs(F.col("orders") - F.col("expected"))).over(same_hour))
    spread = F.greatest(F.lit(1.0), F.sqrt("expected"), 1.5 * F.col("typical"))
    score = (F.col("orders") - F.col("expected")) / spread
    return judged.select("province", "day", "hour", "orders", "expected", score.alias("score")).where(F.abs("score") > UNUSUAL)


def cut_series(values: np.ndarray, shortest: int = SHORTEST_STRETCH) -> list[int]:
    """Where the stretches of a series begin that fit it best with their means.

    Each stretch has at least `shortest` values. The cost is the sum of squared differences from the means and, for
    each stretch, ln(n) times the mean squared difference of neighbours. Of equal costs the fewest stretches win.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    values = values - values.mean()
    penalty = np.log(n) * np.mean(np.diff(values) ** 2)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    noise = 1e-9 * (squares[-1] + penalty)
    best, count, last = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    best[0] = 0.0
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        inside = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        cost = best[start] + np.maximum(inside, 0) + penalty
        near = np.flatnonzero(cost <= cost.min() + noise)
        chosen = near[np.argmin(count[near])]
        best[end], count[end], last[end] = cost[chosen], count[chosen] + 1, chosen
    cuts = [int(last[n])]
    while cuts[-1]:
        cuts.append(int(last[cuts[-1]]))
    return cuts[::-1]


def _stretches(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values(["day", "hour"], ignore_index=True)
    starts = cut_series(series.mean_ms.to_numpy())
    ends = [*starts[1:], len(series)]
    means = [series.mean_ms[a:b].mean() for a, b in zip(starts, ends, strict=True)]
    first, last = series.loc[starts], series.loc[[b - 1 for b in ends]]
    return pd.DataFrame({
        "province": series.province[0],
        "from_day": first.day.to_numpy(), "from_hour": first.hour.to_numpy(),
        "to_day": last.day.to_numpy(), "to_hour": last.hour.to_numpy(),
        "hours": np.diff([*starts, len(series)]),
        "mean_ms": means,
        "change_ms": [None, *np.diff(means)],
    })


def latency_shifts(labelled_facts: DataFrame) -> DataFrame:
    """Stretches of hours between which a province's latency changed lastingly, each with its mean and the change.

    Facts are averaged per hour first. A province then has one value for each hour of the log, however many
    orders there were, and its series is cut in one task.
    """
    hourly = labelled_facts.where("success = 1").groupBy("province", "day", "hour").agg(F.avg("cost_ms").alias("mean_ms"))
    schema = "province string, from_day string, from_hour string, to_day string, to_hour string, hours long, mean_ms double, change_ms double"
    return hourly.groupBy("province").applyInPandas(_stretches, schema)
