"""Turn a table of raw documents into token ids for training, stage by stage.

Each stage takes what the one before kept, and its result is written to the
session's shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.byte_pairs import codec
from tillflow.llm.exact_dedup import find_copies
from tillflow.llm.near_dedup import find_near_copies
from tillflow.llm.quality import keep_good, learn_cutoffs
from tillflow.llm.queries import mix_documents
from tillflow.session import run_folder


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, as all without text do."""
    return keep_good(docs, learn_cutoffs(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is in ``ids``, and all rows without an id, as no verdict can be told to be theirs."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id.

    Of rows that repeat both id and text one stays.  Rows without an id all stay.
    """
    folder = run_folder(spark, "kept-ids")
    kept = find_copies(docs).where("kept").groupBy("doc_id").agg((F.count("*") > 1).alias("repeated"))
    kept.write.parquet(folder)
    kept = spark.read.parquet(folder)
    # Only the few rows with a repeated id are compared by their texts.
    repeated = docs.join(kept.where("repeated").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return _with_ids(docs, kept.where("not repeated")).unionByName(repeated)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents grouped by near-equal texts, keep the one with the smallest id; rows without an id all stay."""
    return _with_ids(docs, find_near_copies(docs).where("kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mixture draws; it draws none twice.  Rows without an id all stay."""
    return _with_ids(docs, mix_documents(docs).where("copies > 0"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, as little-endian unsigned 32-bit integers, and their number; none for a NULL or empty text."""
    to_ids, _ = codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "lang", "source", to_ids("text").alias("token_ids")).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )


STAGES = [
    ("quality rules", drop_poor),
    ("exact dedup", drop_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("source mixture", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
