"""Jobs over a folder of tables: each reads `documents.parquet` whole and returns one operator's result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topwatch.llm.alignment import align_tokenizers, with_pair_counts
from topwatch.llm.exact_duplicates import exact_duplicates
from topwatch.llm.language import fit_languages, identify_language
from topwatch.llm.licenses import find_licenses
from topwatch.llm.mixing import with_rates
from topwatch.llm.near_duplicates import near_duplicates
from topwatch.llm.packing import pack
from topwatch.llm.periodic_runs import collapse_runs
from topwatch.llm.quality import select_by_quality
from topwatch.llm.repeated_lines import drop_repeated_lines
from topwatch.llm.repeated_passages import repeated_passages
from topwatch.llm.token_counts import count_tokens
from topwatch.llm.tokens import token_pieces

SEQUENCE_LENGTH = 2048
#: Tokens that a model reads at once; longer documents are marked.
CONTEXT_LENGTH = 4096


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a Jaccard similarity of 0.85 or more."""
    return near_duplicates(_documents(spark, tables_dir), size=3, percent=85)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of texts that are identical but for white space."""
    return exact_duplicates(_documents(spark, tables_dir))


def tokenizer_json(folder: str | None = None) -> str:
    """Content of the tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a word-piece vocabulary line up in each document."""
    a_json, b_model = _tokenizer_file("byte_bpe_50k.json").decode(), _tokenizer_file("piece_bpe_32k.model")
    aligned = align_tokenizers(_documents(spark, tables_dir), a_json, b_model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return with_pair_counts(aligned.select(F.col("doc_id").cast("long").alias("doc_id"), *aligned.columns[1:5], digest, *aligned.columns[6:]))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a model's context."""
    tokens = count_tokens("text", _tokenizer_file("piece_bpe_32k.model")).alias("n_tokens")
    counted = _documents(spark, tables_dir).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LENGTH)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document, or piece of a long one, in sequences of at most 2,048 tokens."""
    pieces = token_pieces(_documents(spark, tables_dir), tokenizer_json(), SEQUENCE_LENGTH)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pack(pieces.select("doc_id", "piece", "start", length, F.crc32("ids").alias("ids_crc32")), SEQUENCE_LENGTH)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them; `held_out` marks the others."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    named = docs.select("doc_id", held_out.alias("held_out"), identify_language(docs, model).alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraphs that are licence notices, with their families."""
    return find_licenses(_documents(spark, tables_dir))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without runs of lines that stand in an earlier one."""
    return drop_repeated_lines(_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate at which each document is drawn so that sources, languages and topics get their target weights."""
    return with_rates(_documents(spark, tables_dir)).select("doc_id", "source", "lang", "_mix.*")


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents resemble those labelled good."""
    return select_by_quality(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def passages_in_several_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of documents that repeat 50 words or more of the corpus."""
    return repeated_passages(_documents(spark, tables_dir))


def repeated_run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of repeated words in each document, its longest one, and digests of all runs and of the text without them."""
    plain = F.sha2(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " ")), 256)
    found = collapse_runs(docs.select("doc_id", "text", plain.alias("plain")), keep=("plain",))
    runs = F.coalesce("runs", F.expr("array()"))
    best = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    lines = F.array_join(F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("-1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size(runs) > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.coalesce(F.sha2("collapsed", 256), "plain").alias("collapsed_sha256"),
    )
