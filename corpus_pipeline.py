"""From raw documents to packed training sequences, stage by stage.

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, "/data/tables")

Each stage takes the session, the documents that the stage before kept, and the folder of tables. Its result
is written as Parquet to the shared folder of the session; the last one stays there, the others are deleted after use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topwatch.llm.jobs import SEQUENCE_LENGTH, tokenizer_json
from topwatch.llm.links import shared_folder
from topwatch.llm.mixing import draw_mix
from topwatch.llm.near_duplicates import near_duplicates
from topwatch.llm.packing import pack, sequences
from topwatch.llm.quality import keep_good
from topwatch.llm.repeated_lines import drop_repeated_lines
from topwatch.llm.tokens import token_pieces
from topwatch.plans.storage import file_system


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents unlike those that `labels` calls good."""
    return keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deletes runs of lines that stand in an earlier document, and documents that hold nothing else."""
    return drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares at least 0.8 of its five-word shingles."""
    spare = near_duplicates(docs, size=5, percent=80).where("NOT kept").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draws about half of the tokens, with small sources, languages and topics given more weight than they have."""
    return draw_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in sequences of at most 2,048, each with the documents that it holds."""
    pieces = token_pieces(docs, tokenizer_json(), SEQUENCE_LENGTH)
    return sequences(pack(pieces.withColumn("length", (F.octet_length("ids") / 4).cast("int")), SEQUENCE_LENGTH))


STAGES = [
    ("quality", good_documents),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of `documents.parquet` in `tables_dir`."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
        if number > 1:
            fs, used = file_system(spark, f"{folder}/stage-{number - 1}")
            fs.delete(used, True)
    return docs
