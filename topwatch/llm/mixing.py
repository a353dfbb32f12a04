"""Mixing sources to target weights by iterative proportional fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topwatch.llm.links import saved
from topwatch.llm.simhash import fingerprint

#: Change of a rate below which the fit is done.
CLOSE = 0.005


def topic(text: Column | str) -> Column:
    """One of 16 groups of texts by the first bits of their SimHash, so texts with shared phrases mostly meet."""
    return F.substring(fingerprint(text), 1, 1)


def token_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def fitted_rates(cells: DataFrame, dimensions: list[str], share: float, evenness: float) -> DataFrame:
    """`cells` (`dimensions`, `tokens`) with `rate`, the probability to draw a document of the cell.

    Target weights of a dimension are its values' token shares to the power `1 - evenness`, scaled to one: 0
    keeps the mix, 1 makes all values equal. Rates are raked to one dimension after the other until they
    settle, or, where no rates meet all targets, until they no longer come closer to each other. No rate
    exceeds 1, so a value with too few tokens is taken whole.
    """
    now = cells.withColumn("rate", F.lit(float(share))).withColumn("total", F.lit(cells.agg(F.sum("tokens")).first()[0] or 0))
    for name in dimensions:
        weights = cells.groupBy(name).agg(F.pow(F.sum("tokens") / 1.0, F.lit(1.0 - evenness)).alias("weight")).where("weight > 0")
        sum_ = weights.agg(F.sum("weight")).first()[0] or 1.0
        weights = weights.select(F.col(name).alias("_value"), (F.col("weight") / sum_).alias(f"want_{name}"))
        now = now.join(weights, F.col(name).eqNullSafe(F.col("_value")), "left").drop("_value")
    now = saved(now)
    moved = float("inf")
    while True:
        now = now.withColumn("was", F.col("rate"))
        for name in dimensions:
            expected = F.sum(F.col("tokens") * F.col("rate")).over(Window.partitionBy(name))
            factor = F.col(f"want_{name}") * F.col("total") * share / expected
            now = now.withColumn("rate", F.least(F.lit(1.0), F.col("rate") * F.coalesce(factor, F.lit(1.0))))
        now = saved(now)
        before, moved = moved, now.agg(F.max(F.abs(F.col("rate") - F.col("was")))).first()[0] or 0
        if moved < CLOSE or moved > 0.99 * before:
            break
    return now.select(*dimensions, "tokens", "rate")


def _mixed(docs: DataFrame, share: float, evenness: float) -> DataFrame:
    """`own`, a row of `docs`, and `mix`, what `with_rates` adds to it."""
    rows = docs.select(F.struct("*").alias("own"), topic("text").alias("topic"), token_count("text").alias("tokens"))
    cell = [F.col("own.source").alias("source"), F.col("own.lang").alias("lang"), "topic"]
    cells = saved(rows.groupBy(*cell).agg(F.sum("tokens").alias("tokens")))
    rates = fitted_rates(cells, ["source", "lang", "topic"], share, evenness)
    rates = rates.select(F.struct("source", "lang", "topic").alias("cell"), "rate")
    chance = F.shiftrightunsigned(F.xxhash64("own.doc_id", F.lit("mix")), 11) / F.lit(float(1 << 53))
    names = zip(("own.source", "own.lang", "topic"), ("source", "lang", "topic"), strict=True)
    same = [F.col(a).eqNullSafe(F.col(f"cell.{b}")) for a, b in names]
    joined = rows.join(rates, same[0] & same[1] & same[2])
    return joined.select("own", F.struct("topic", "tokens", "rate", (chance < F.col("rate")).alias("drawn")).alias("mix"))


def with_rates(docs: DataFrame, share: float = 0.5, evenness: float = 0.3) -> DataFrame:
    """`docs` with a column `_mix`: `topic`, `tokens`, `rate` and whether the document is `drawn`.

    Dimensions are `source`, `lang` and the text's topic; null is a value like others. Documents are drawn
    by a hash of doc_id, so repeated rows share their fate. Texts without a word have no tokens and are
    drawn at the rate of their cell. Other columns stay, but for one named `_mix`, which is replaced.
    """
    kept = [F.col("own")[c].alias(c) for c in docs.columns if c != "_mix"]
    return _mixed(docs, share, evenness).select(*kept, F.col("mix").alias("_mix"))


def draw_mix(docs: DataFrame, share: float = 0.5, evenness: float = 0.3) -> DataFrame:
    """The drawn rows of `docs`, with all their columns whatever their names."""
    return _mixed(docs, share, evenness).where("mix.drawn").select("own.*")
