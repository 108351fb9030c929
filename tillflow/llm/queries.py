"""Ready-to-run queries of the text operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.byte_pairs import round_trip
from tillflow.llm.exact_dedup import find_copies
from tillflow.llm.lexical_search import build_index, search
from tillflow.llm.main_text import extract_main_text
from tillflow.llm.manifest import build_manifest, fold, leaf_digest, proof_text
from tillflow.llm.mixture import draw_mixture
from tillflow.llm.near_dedup import find_near_copies
from tillflow.llm.quality import judge_quality
from tillflow.llm.repeats import remove_repeats
from tillflow.llm.secret_scan import FORMS, find_secrets
from tillflow.llm.shards import shuffle_into_shards
from tillflow.llm.url_rules import LOWER, UPPER, judge_urls
from tillflow.llm.web_archive import index_archives, write_archives
from tillflow.session import run_folder

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# The source tree of the mixture: kind of text by length in bytes, language, source.
LENGTH_KINDS = (("note", 1_000), ("article", 20_000))
MIXTURE_EPOCHS = 8  # scarce texts are repeated up to this often to reach their weights
MIXTURE_WEIGHTS = {"kind": {"note": 1, "article": 4, "long": 3}, "lang": {"en": 5, "de": 2, "fr": 2, "es": 2}}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the shuffle into 24 equal shards puts each document."""
    shuffled = shuffle_into_shards(_table(spark, folder, "documents"), 24)
    text = F.coalesce("record.text", F.lit(""))
    return shuffled.select(
        "record.doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to passages of 200 bytes or more that stand elsewhere too."""
    cut = remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether URL rules allow or block each page."""
    return judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def mix_documents(documents: DataFrame, max_epochs: int = 1) -> DataFrame:
    """Draw documents to the target weights of text kind, language and source, each at most ``max_epochs`` times."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    kind = F.lit("long")
    for name, limit in reversed(LENGTH_KINDS):
        kind = F.when(size < limit, name).otherwise(kind)
    # About four bytes make a token.
    levels = {"kind": kind, "lang": F.col("lang"), "source": F.col("source")}
    return draw_mixture(documents, levels, MIXTURE_WEIGHTS, F.ceil(size / 4), max_epochs=max_epochs)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters the training mixture."""
    return mix_documents(_table(spark, folder, "documents"), MIXTURE_EPOCHS)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    there_and_back = round_trip(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return (
        _table(spark, folder, "documents")
        .select("doc_id", there_and_back("text").alias("trip"))
        .select(
            "doc_id",
            (F.octet_length("trip.ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("trip.ids", 256).alias("ids_sha256"),
            F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        )
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the known forms, and all spans."""
    found = find_secrets(_table(spark, folder, "documents"))
    listed = F.transform("spans", lambda s: F.concat_ws(":", s.kind, s.start, s.end))
    known = F.filter("spans", lambda s: s.kind.isin(*FORMS))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}") for kind in FORMS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.array_join(F.transform(known, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","), 256).alias("base_sha256"),
        F.array_join(listed, ",").alias("spans"),
    )


def deduplicate_exactly(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each of the documents with equal texts."""
    return find_copies(_table(spark, folder, "documents"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document's text and whether it passes the quality rules."""
    return judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels")).drop("n_lines")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_nearly(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents each document belongs to."""
    return find_near_copies(_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives hold of each page after a write and a read: its payload's size and digest, or whose it repeats."""
    pages, archives = _table(spark, folder, "pages"), run_folder(spark, "web-archives")
    write_archives(pages, archives)
    kind = pages.schema["page_id"].dataType
    return index_archives(spark, archives).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "url_key"
    )


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return search(build_index(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"), 50)


RECORD = ("doc_id", "source", "lang", "n_chars", "text")


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof in the dataset's manifest, and whether it still holds after a fifth of the texts was changed.

    The changed texts have their letters A-Z in lower case, as a careless
    rewrite of the corpus would leave them.
    """
    rewritten = leaf_digest(RECORD, {"text": F.translate("text", UPPER, LOWER)})
    found = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, rewritten)
    proven = build_manifest(_table(spark, folder, "documents"), leaf_digest(RECORD), found=found)
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(proof_text(), 256).alias("proof_sha256"),
        fold(F.coalesce("found", "leaf")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
