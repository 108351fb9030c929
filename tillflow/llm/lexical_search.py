"""Ranked search for words: an index in blocks of documents, and queries that skip what cannot rank.

In each block, a query's short posting lists are summed up first, term at a
time, and then count as one list beside the long ones.  These are walked
document at a time, and a range of documents whose greatest possible score is
below the k-th best one found so far is skipped.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.session import run_folder

BLOCK_BYTES = 8 << 20  # of text indexed as one block
PIECE = 1 << 20  # bytes of a text that are split into terms at a time
QUERY_BYTES = 4 << 20  # of queries searched for together; they are sent to every task
RANGE = 256  # documents that are evaluated or skipped together
SHORT = 16  # a list is short if it names fewer than one document in so many

# Letters and digits of ASCII and all bytes beyond it make up terms; A-Z are lower-cased, the rest parts terms.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
GAP = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """A text's terms in order, in lists of about a PIECE."""
    text, start = text or b"", 0
    while start < len(text):
        gap = GAP.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        yield text[start:end].translate(FOLD).split()
        start = end


POSTINGS = pa.schema(
    [
        ("block", pa.int64()),
        ("term", pa.binary()),  # NULL in the one row that lists the block's documents
        ("docs", pa.list_(pa.int64())),  # ids in that row, elsewhere places in it
        ("counts", pa.list_(pa.int64())),  # terms in the document, elsewhere occurrences of this one
    ]
)
POSTINGS_DDL = "block long, term binary, docs array<long>, counts array<long>"


def _index_block(block: int, ids: list[int], texts: list[bytes | None]) -> pa.RecordBatch:
    order = sorted(range(len(ids)), key=ids.__getitem__)
    vocabulary: dict[bytes, int] = defaultdict(itertools.count().__next__)
    found, lengths = [np.empty(0, np.int64)], np.zeros(len(ids), np.int64)
    for place, row in enumerate(order):
        for words in terms(texts[row]):
            numbers = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
            lengths[place] += len(words)
            found.append((numbers << 32) | place)
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    starts = np.searchsorted(keys, np.arange(len(vocabulary) + 1) << 32)
    ends = np.r_[0, starts + len(ids)].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(vocabulary) + 1, block)),
            pa.array([None, *vocabulary], pa.binary()),
            pa.ListArray.from_arrays(ends, np.r_[np.array(ids, np.int64)[order], keys & 0xFFFFFFFF]),
            pa.ListArray.from_arrays(ends, np.r_[lengths, counts]),
        ],
        schema=POSTINGS,
    )


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = itertools.count(TaskContext.get().partitionId() << 32)
    ids: list[int] = []
    texts: list[bytes | None] = []
    size = 0
    for batch in batches:
        for id, text in zip(batch["id"].to_pylist(), batch["text"]):
            ids.append(id)
            texts.append(text.as_py())
            size += len(texts[-1] or b"") + 64
            if size > BLOCK_BYTES:
                yield _index_block(next(blocks), ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield _index_block(next(blocks), ids, texts)


@dataclass(frozen=True)
class Index:
    """A stored index: its postings and, over all documents, how many have a term and how many terms they have."""

    postings: DataFrame
    documents: int
    terms: int


def build_index(documents: DataFrame, id: str = "doc_id", text: str = "text") -> Index:
    """Index every document where it is read, without a shuffle.

    A NULL text has no terms.  Ids are integers; a document without an id cannot
    be named in a result and is left out of the index and its statistics.
    Documents that share an id are ranked each on its own.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "lexical-index")
    rows = documents.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    rows.mapInArrow(_index, POSTINGS_DDL).write.parquet(folder)
    postings = spark.read.schema(POSTINGS_DDL).parquet(folder)
    lengths = postings.where("term is null")
    totals = lengths.select(
        F.size(F.filter("counts", lambda n: n > 0)).alias("documents"), F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("terms")
    )
    counted = totals.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    return Index(postings, *counted)


def impact(weight: int, count: np.ndarray, length: np.ndarray, totals: tuple[int, int]) -> np.ndarray:
    """What ``count`` occurrences of a term add to the score of documents of ``length`` terms, in whole numbers.

    Repeats count ever less, and less in documents longer than the average.
    """
    documents, all_terms = totals
    norm = 50 + (50 * length * documents) // all_terms
    return weight * ((1_000_000_000 * count) // (1000 * count + 20 * norm))


class Block:
    """The posting lists of one block, with what each adds to a document's score."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.bounds = np.arange(0, len(ids) + RANGE, RANGE)
        self.short: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        self.long: dict[bytes, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}

    def add(self, term: bytes, places: np.ndarray, added: np.ndarray) -> None:
        if len(places) * SHORT < len(self.ids):
            self.short[term] = places, added
            return
        starts = np.searchsorted(places, self.bounds)
        most = np.zeros(len(starts) - 1, np.int64)  # that the list adds in each range
        filled = np.flatnonzero(starts[1:] > starts[:-1])
        most[filled] = np.maximum.reduceat(added, starts[filled])
        self.long[term] = places, added, starts, most

    def best(self, query: Iterable[bytes], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """ids and scores of all documents that may be among the ``k`` best, if these score ``floor`` or more."""
        sums = np.zeros((len(self.bounds) - 1) * RANGE, np.int64)
        for term in query:
            if term in self.short:
                places, added = self.short[term]
                sums[places] += added
        lists = [self.long[term] for term in query if term in self.long]
        possible = sums.reshape(-1, RANGE).max(axis=1) + sum(most for *_, most in lists)
        floor = max(floor, 1, _kth(sums, k))
        kept_ids, kept_scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at in np.flatnonzero(possible >= floor).tolist():
            if possible[at] < floor:
                continue  # the floor has risen since
            low = at * RANGE
            scores = sums[low : low + RANGE]
            for places, added, starts, _ in lists:
                span = slice(starts[at], starts[at + 1])
                scores[places[span] - low] += added[span]
            good = np.flatnonzero(scores >= floor)
            if len(good):
                kept_ids.append(self.ids[low + good])
                kept_scores.append(scores[good])
                floor = max(floor, _kth(np.concatenate(kept_scores), k))
        return np.concatenate(kept_ids), np.concatenate(kept_scores)


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _searcher(queries: list[list[bytes]], weights: dict[bytes, int], totals: tuple[int, int], k: int) -> Callable:
    """A function over the postings of whole blocks, a block's document list first, that yields each query's best."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)

        def finish(block: Block) -> None:
            for i, query in enumerate(queries):
                ids, scores = best[i]
                more_ids, more_scores = block.best(query, k, _kth(scores, k))
                if len(more_ids):
                    ids, scores = np.r_[ids, more_ids], np.r_[scores, more_scores]
                    first = np.lexsort((ids, -scores))[:k]
                    best[i] = ids[first], scores[first]

        block = None
        for batch in batches:
            for term, docs, counts in zip(batch["term"].to_pylist(), batch["docs"], batch["counts"]):
                docs, counts = (x.values.to_numpy(zero_copy_only=False) for x in (docs, counts))
                if term is None:
                    if block:
                        finish(block)
                    block, lengths = Block(docs), counts
                else:
                    block.add(term, docs, impact(weights[term], counts, lengths[docs], totals))
        if block:
            finish(block)
        for i, (ids, scores) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i, np.int32)), pa.array(ids), pa.array(scores)], names=["query", "doc", "score"])

    return search


def _groups(queries: DataFrame, id: str, text: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The queries and their distinct terms, in groups of QUERY_BYTES; the driver holds one partition and one group."""
    group, size = [], 0
    for item, content in queries.select(id, F.col(text).cast("binary")).toLocalIterator():
        group.append((item, sorted({term for words in terms(content) for term in words})))
        size += len(content or b"") + 64
        if size > QUERY_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def search(index: Index, queries: DataFrame, k: int = 50, id: str = "item_id", text: str = "text") -> DataFrame:
    """For each query the ``k`` documents with the highest scores above 0: id, rank (from 1), doc_id and score.

    Each distinct term of a query counts once, the more the rarer it is among
    the documents.  Equal scores are ranked by ascending doc_id.  A query
    without a term that the documents hold gives no row; rows that repeat a
    query are each answered.  Queries are searched for in groups, each in one
    pass over the postings of its own terms.
    """
    spark, folder = queries.sparkSession, run_folder(queries.sparkSession, "lexical-search")
    kind = queries.schema[id].dataType.simpleString()
    found = spark.createDataFrame([], f"item {kind}, rank int, doc long, score long")
    found.write.parquet(folder)
    for group in _groups(queries, id, text):
        items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(group)], f"query int, item {kind}")
        best = _best(spark, index, [query for _, query in group], k)
        best.join(F.broadcast(items), "query").select(*found.columns).write.mode("append").parquet(folder)
    return spark.read.schema(found.schema).parquet(folder).toDF(id, "rank", "doc_id", "score")


def _best(spark: SparkSession, index: Index, queries: list[list[bytes]], k: int) -> DataFrame:
    """query (its place in the list), rank, doc and score of the ``k`` best documents of each query."""
    sought = spark.createDataFrame([(term,) for term in set(itertools.chain(*queries))], "term binary")
    lists = index.postings.join(F.broadcast(sought), "term")  # under QUERY_BYTES
    held = lists.groupBy("term").agg(F.sum(F.size("docs")).alias("n")).collect()  # a number for each of these terms
    weights = {bytes(r["term"]): math.floor(1000 * math.log((2 * index.documents + 2) / (2 * r["n"] + 1))) for r in held}
    columns = index.postings.columns
    found = (
        lists.select(*columns)
        .union(index.postings.where("term is null"))
        .repartition("block")
        .sortWithinPartitions("block", "term")  # NULL, the block's documents, first
        .mapInArrow(_searcher(queries, weights, (index.documents, index.terms), k), "query int, doc long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)
