"""Exact duplicates: a Bloom filter of repeated hashes decides which rows have to be grouped at all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topwatch.llm.links import saved

#: Words of 64 bits in the filter. It is broadcast, and never exceeds 16 bytes times this number. With far
#: more copies than words, more rows pass the filter and are grouped for nothing; results stay the same.
FILTER_WORDS = 1 << 20
WHITE_SPACE = " \t\n\v\f\r"


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """`doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` for each row of `docs` (`doc_id`, `text`).

    Texts are equal if they are identical without white space (space, tab to carriage return); null counts
    as empty. Of equal texts the row with the most code points stays, then the one with the smallest
    doc_id (null last), then any one of repeated rows. Other columns are ignored.

    The first pass marks every hash by three bits of one word of the filter and keeps the marks that occur
    twice. The second pass probes all rows: only those that hit are grouped, the others are unique.
    """
    digest = F.sha2(reduce(lambda text, c: F.replace(text, F.lit(c), F.lit("")), WHITE_SPACE, _text()), 256)
    rows = saved(
        docs.select(
            "doc_id", F.length(_text()).alias("chars"), F.unhex(digest).alias("digest"), F.monotonically_increasing_id().alias("row")
        )
    )
    hash_ = F.xxhash64("digest")
    marked = rows.withColumn("word", F.pmod(hash_, F.lit(FILTER_WORDS)).cast("int")).withColumn("mark", _mark(hash_))
    often = marked.groupBy("word", "mark").agg(F.count("*").alias("n")).where("n > 1")
    filter_ = often.groupBy("word").agg(F.bit_or("mark").alias("bits"))
    probed = marked.join(F.broadcast(filter_), "word", "left").withColumn(
        "hit", F.coalesce(F.col("mark").bitwiseAND(F.col("bits")) == F.col("mark"), F.lit(False))
    )
    again = probed.where("hit").select("doc_id", "chars", "digest", "row")
    groups = saved(
        again.groupBy("digest").agg(
            F.count("*").alias("group_size"), F.min(F.struct(-F.col("chars"), F.isnull("doc_id"), "doc_id", "row")).alias("best")
        )
    )
    grouped = again.join(groups, "digest").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "digest"
    )
    single = probed.where("NOT hit").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long"), F.lit(True), "digest")
    return grouped.union(single).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _mark(hash_: Column) -> Column:
    """Three bits of a word, chosen by bits of the hash that do not choose the word."""
    places = [F.shiftrightunsigned(hash_, shift).bitwiseAND(F.lit(63)).cast("int") for shift in (20, 26, 32)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)
