"""Maintenance of the plain word-count table ``(words, count)``.

Edits ``(edit_id, tx_id, action, words, count, edit_ts)`` are applied in
``edit_id`` order. Inserts sharing a ``tx_id`` commit together or not at all;
each delete removes every row present at that point whose word is exactly
equal. The whole edit log is applied with joins and aggregations; no edit is
replayed one at a time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topwatch.functions import int_text


def wordcount_scan(table: DataFrame) -> DataFrame:
    """Every row of the table as typed rows, repeats and NULLs kept."""
    return table.select(F.col("words").cast("string"), F.col("count").cast("int"))


def committed_inserts(edits: DataFrame) -> DataFrame:
    """Insert rows of transactions whose counts all convert, with the position
    (``edit_id`` of the transaction's first edit) at which they take effect."""
    value, ok = int_text(F.col("count"))
    inserts = edits.where(F.col("action") == "insert").select(
        "tx_id", "edit_id", "words", value.alias("count"), ok.alias("ok")
    )
    tx = inserts.groupBy("tx_id").agg(
        F.bool_and("ok").alias("tx_ok"), F.min("edit_id").alias("applied_at")
    )
    return (
        inserts.join(tx, on="tx_id")
        .where(F.col("tx_ok"))
        .select("words", "count", "applied_at")
    )


def wordcount_append(table: DataFrame, edits: DataFrame) -> DataFrame:
    """The table with all committed inserts appended; deletes are ignored."""
    return wordcount_scan(table).unionByName(committed_inserts(edits).select("words", "count"))


def _last_delete_per_word(edits: DataFrame) -> DataFrame:
    return (
        edits.where((F.col("action") == "delete") & F.col("words").isNotNull())
        .groupBy("words")
        .agg(F.max("edit_id").alias("deleted_at"))
    )


def wordcount_delete(table: DataFrame, edits: DataFrame) -> DataFrame:
    """The table without rows whose word equals a requested delete word.

    An anti-join on exact text. NULL words never match, so they pass by the
    join instead of meeting in one of its tasks.
    """
    deletes = _last_delete_per_word(edits).select("words")
    rows = wordcount_scan(table)
    kept = rows.where(F.col("words").isNotNull()).join(deletes, on="words", how="left_anti")
    return kept.unionByName(rows.where(F.col("words").isNull()))


def wordcount_maintenance(table: DataFrame, edits: DataFrame) -> DataFrame:
    """The table after applying every edit in ``edit_id`` order.

    A row survives unless some delete of its exact word comes after the point
    at which the row appeared (before all edits for stored rows, the first
    edit of its transaction for inserted rows). Only the latest delete per
    word matters, so the edits reduce to one row per deleted word. No delete
    matches a NULL word; those rows pass by the join.
    """
    stored = wordcount_scan(table).withColumn("applied_at", F.lit(None).cast("bigint"))
    rows = stored.unionByName(committed_inserts(edits))
    last_delete = _last_delete_per_word(edits)
    survives = F.col("deleted_at").isNull() | (
        F.col("applied_at").isNotNull() & (F.col("applied_at") > F.col("deleted_at"))
    )
    named = rows.where(F.col("words").isNotNull()).join(last_delete, on="words", how="left").where(survives)
    return named.select("words", "count").unionByName(rows.where(F.col("words").isNull()).select("words", "count"))
