"""Removal of lines that occurred before, in DataFrame operations only.

Of every two neighbouring lines the one with the smaller hash is a fingerprint, and so is every single line of
`LONG` characters or more. So all runs of two lines hold a fingerprint, the same one wherever the run stands. Only
fingerprints that stand in several places are looked at further: each match is extended to the line before and
the one behind, and what repeats an earlier place is deleted. Short lines are common by chance and stay unless
a neighbour is repeated with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topwatch.llm.links import saved

#: Characters from which a single line is a run of its own.
LONG = 20

#: Lines with the line breaks behind them, so that joining them gives the text again.
_LINES = r"split(text, '(?<=\n)(?=[^\n])')"
_HASHES = f"""
    transform(transform({_LINES}, x -> rtrim(' \t\n\r', x)),
              x -> struct(xxhash64(x) AS hash, length(ltrim(' \t', x)) >= {LONG} AS long))"""
#: Each line with its neighbours' hashes.
_PLACES = """
    arrays_zip(sequence(1, size(lines)), lines.hash, lines.long,
               concat(array(cast(null AS long)), lines.hash), slice(lines.hash, 2, size(lines)))"""
#: The runs that a fingerprint belongs to: with the next line, with the one before, and alone.
_RUNS = """
    inline(filter(array(
        struct(if(line <= after, xxhash64(line, after), null) AS run, at AS start, at + 1 AS stop),
        struct(if(line < before, xxhash64(before, line), null) AS run, at - 1 AS start, at AS stop),
        struct(if(long, line, null) AS run, at AS start, at AS stop)), r -> r.run IS NOT NULL))"""


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is computed once for each row, however often later expressions use it."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` without lines that stand earlier in the corpus, by doc_id and then position.

    A line goes if it has 20 characters or more, or if a neighbouring line was repeated with it. White space at
    the end of a line does not count. A document of a single line is a run of its own. `n_chars`, if present,
    follows the text. Documents of which nothing is left are dropped; null and blank texts stay as they are. Rows
    with equal doc_id and text are one document and stay or go together; a null doc_id comes first. Other
    columns stay, whatever their names.
    """
    rows = docs.select(F.struct("doc_id", F.xxhash64("text")).alias("id"), F.col("text").cast("string").alias("text"), F.struct("*").alias("own"))
    lines = _once(rows.where("text RLIKE '[^ \\\\t-\\\\r]'").select("id", "text"), "lines", F.expr(_HASHES)).drop("text")
    places = lines.select("id", (F.size("lines") == 1).alias("only"), F.inline(F.expr(_PLACES)).alias("at", "line", "long", "before", "after"))
    places = places.where("at IS NOT NULL").withColumn("long", F.col("long") | F.col("only")).drop("only")
    prints = saved(places.where("long OR line <= after OR line < before"))

    often = prints.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    runs = saved(prints.join(often, "line").select("id", F.expr(_RUNS)))
    first = runs.groupBy("run").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    gone = runs.join(first, "run").where("struct(id, start) <> first").select("id", "start", "stop").distinct()

    before = F.max("stop").over(Window.partitionBy("id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1))
    gaps = gone.select("id", "stop", "start", (F.coalesce(before, F.lit(0)) + 1).alias("from"))
    piece = F.when(F.col("start") > F.col("from"), F.struct("from", (F.col("start") - F.col("from")).alias("size")))
    left = gaps.groupBy(F.col("id").alias("of")).agg(F.array_sort(F.collect_list(piece)).alias("pieces"), F.max("stop").alias("last"))

    kept = _once(rows.join(left, F.col("id") == F.col("of"), "left"), "lines", F.expr(f"if(of IS NULL, null, {_LINES})"))
    parts = "concat(flatten(transform(pieces, p -> slice(lines, p.from, p.size))), slice(lines, last + 1, size(lines)))"
    kept = kept.withColumn("text", F.when(F.col("of").isNull(), F.col("text")).otherwise(F.expr(f"array_join({parts}, '')")))
    columns = {c: F.col("own")[c] for c in docs.columns} | {"text": F.col("text").cast(docs.schema["text"].dataType)}
    if "n_chars" in docs.columns:
        size = F.when(F.col("of").isNull(), F.col("own.n_chars")).otherwise(F.length("text"))
        columns["n_chars"] = size.cast(docs.schema["n_chars"].dataType)
    return kept.where("of IS NULL OR text <> ''").select(*(value.alias(c) for c, value in columns.items()))
