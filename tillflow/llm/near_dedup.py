"""Near-duplicate documents by MinHash: links of word-shingle similarity and their components."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from tillflow.llm.components import connected_components
from tillflow.session import run_folder

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent of the union that two linked documents share at least
# A pair at that similarity agrees in a whole band with 0.75**5 = 0.24, so it
# misses all 51 bands about once in a million.
BANDS, BAND_HASHES = 51, 5
HASHES = BANDS * BAND_HASHES
# Of 255 minima, linked documents share 191 give or take 7; under 150 lie six deviations.
FEWEST_SHARED = 150
SLICE = 1 << 18  # shingles hashed at once

_random = np.random.default_rng(20)
WORD_FACTORS = _random.integers(1 << 62, size=SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
FACTORS = _random.integers(1 << 32, size=HASHES, dtype=np.uint32) | np.uint32(1)
OFFSETS = _random.integers(1 << 32, size=HASHES, dtype=np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A-Z are lower-cased and words part at ASCII white space.  A text of fewer
    words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes lower and split by ASCII alone
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < SHINGLE_WORDS:
        sums = np.array([(hashes * WORD_FACTORS[: len(words)]).sum() + np.uint64(len(words))])
    else:
        count = len(words) - SHINGLE_WORDS + 1
        sums = sum(hashes[i : i + count] * WORD_FACTORS[i] for i in range(SHINGLE_WORDS))
    sums ^= sums >> np.uint64(31)
    return np.unique(sums * np.uint64(0x9E3779B97F4A7C15))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the minimum of every hash function over its members: rows of HASHES numbers."""
    out = np.full((HASHES, len(sets)), np.iinfo(np.uint32).max, np.uint32)
    filled = [i for i, members in enumerate(sets) if len(members)]
    start = 0
    while start < len(filled):
        end, size = start, 0
        while end < len(filled) and (end == start or size + len(sets[filled[end]]) <= SLICE):
            size, end = size + len(sets[filled[end]]), end + 1
        group = [sets[i] for i in filled[start:end]]
        members = (np.concatenate(group) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, group[:-1])])
        for i in range(HASHES):
            out[i, filled[start:end]] = np.minimum.reduceat(members * FACTORS[i] + OFFSETS[i], starts)
        start = end
    return out.T


SKETCH = StructType(
    [
        StructField("n_shingles", LongType()),
        StructField("content", BinaryType()),  # names the set
        StructField("bands", ArrayType(LongType())),
        StructField("signature", BinaryType()),  # a byte of each minimum
    ]
)


@F.pandas_udf(SKETCH)
def sketch(texts: pd.Series) -> pd.DataFrame:
    sets = [shingles(text) for text in texts]
    rows = np.ascontiguousarray(minima(sets))
    bands = [
        [xxhash.xxh3_64_intdigest(row[i : i + BAND_HASHES].tobytes(), seed=i) - (1 << 63) for i in range(0, HASHES, BAND_HASHES)]
        for row in rows
    ]
    return pd.DataFrame(
        {
            "n_shingles": [len(members) for members in sets],
            "content": [xxhash.xxh3_128_digest(members.tobytes()) for members in sets],
            "bands": bands,
            "signature": [row.astype(np.uint8).tobytes() for row in rows],
        }
    )


@F.pandas_udf(LongType())
def shared_minima(left: pd.Series, right: pd.Series) -> pd.Series:
    if not len(left):
        return pd.Series([], dtype="int64")
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, HASHES) for x in (left, right))
    return pd.Series((a == b).sum(axis=1))


@lru_cache(maxsize=8)
def _remembered(text: str) -> np.ndarray:
    return shingles(text)


@F.pandas_udf(BooleanType())
def similar(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether the full shingle sets of two texts are as similar as SIMILARITY asks."""
    out = []
    for a, b in zip(left, right):
        a, b = _remembered(a), shingles(b)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        out.append(100 * shared >= SIMILARITY * (len(a) + len(b) - shared))
    return pd.Series(out, dtype=bool)


BLOCK = 500  # texts of a crowd that are compared with BLOCK others at a time
COLUMNS = 1 << 12


def _links_between_components(crowd: pd.DataFrame) -> pd.DataFrame:
    """Links between texts of different components, as few as join the same components.

    Intersections are products of the matrix that has a row for each text and a
    column for each shingle, a slice of columns at a time.
    """
    sets = [shingles(text) for text in crowd["text"]]
    sizes = np.array([len(members) for members in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = uses[column] > 1
    column = (np.cumsum(uses > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[common][order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        incidence = np.zeros((len(sets), COLUMNS), np.float32)
        incidence[row[part], column[part] - start] = 1
        shared += incidence @ incidence.T
    a, b = np.nonzero(np.triu(100 * shared >= SIMILARITY * (sizes[:, None] + sizes - shared), 1))
    nodes, component = crowd["node"].to_numpy(), crowd["component"].to_numpy()
    joined: dict[int, int] = {}

    def root(x: int) -> int:
        while x in joined:
            x = joined[x]
        return x

    links = []
    for i, j in zip(a.tolist(), b.tolist()):
        if (x := root(component[i])) != (y := root(component[j])):
            joined[max(x, y)] = min(x, y)
            links.append((nodes[i], nodes[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _stored(frame: DataFrame, folder: str, name: str) -> DataFrame:
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.parquet(f"{folder}/{name}")


def _component_of(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _crowd_links(buckets: DataFrame, components: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """The links that a comparison with each bucket's leader cannot show.

    Two texts may be similar to each other but not to the leader.  That needs a
    bucket of three or more whose members are not all in one component yet.
    Texts that such buckets tie together are a crowd.  All pairs of its blocks
    are compared, each pair of blocks as a task's group.
    """
    members = _component_of(buckets.where(F.col("members") > 2), components)
    unresolved = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unresolved = _stored(unresolved, folder, "unresolved")
    tied = members.join(unresolved, "bucket", "left_semi").select("leader", "node").where("leader <> node")
    crowds = connected_components(tied)
    crowds = crowds.union(crowds.select("component", "component").distinct()).toDF("node", "crowd")
    blocks = crowds.groupBy("crowd").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        _component_of(crowds, components)
        .join(blocks, "crowd")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(texts, "node")
        .select("crowd", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "component", "text")
    )
    return dealt.groupBy("crowd", "low", "high").applyInPandas(_links_between_components, "a long, b long")


def find_near_copies(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents linked, directly or through others, by near-equal texts.

    Two documents are linked when SIMILARITY percent of their distinct shingles
    of SHINGLE_WORDS words are shared.  Returns id, n_shingles, component_id
    (the smallest id reachable) and kept (whether it is the document's own):
    one row per input row.  Texts without words, NULL among them, are linked
    with nothing.  Ids are integers; a row whose id is NULL stands alone, with
    a NULL component, and is kept.  Rows that share an id count as one document
    with all their texts.

    Equal shingle sets are one node.  Nodes that agree in a band of minima meet
    in a bucket, where each is compared with the smallest, first by signature,
    then by full sets; so a bucket of n nodes gives n - 1 pairs.  What that may
    miss, ``_crowd_links`` finds.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "near-dedup")
    sketches = documents.select(F.col(id).cast("long").alias("id"), sketch(F.col(text)).alias("s")).select("id", "s.*")
    sketches = _stored(sketches, folder, "sketches")
    nodes = (
        sketches.where("n_shingles > 0 and id is not null")
        .groupBy("content")
        .agg(F.min(F.struct("id", "bands", "signature")).alias("first"))
        .select("content", F.col("first.id").alias("node"), "first.bands", "first.signature")
    )
    nodes = _stored(nodes, folder, "nodes")

    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    leaders = banded.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("members")).where("members > 1")
    # Stored first, aggregates join as plain tables, so that adaptive execution can split a very large bucket.
    leaders = _stored(leaders, folder, "leaders")
    buckets = _stored(banded.join(leaders, "bucket"), folder, "buckets")
    candidates = documents.select(F.col(id).cast("long").alias("node"), F.col(text).alias("text"))
    texts = _stored(candidates.join(buckets.select("node").distinct(), "node"), folder, "texts")

    pairs = buckets.where("leader <> node").select("leader", "node").distinct()
    signed = nodes.select("node", "signature")
    pairs = (
        pairs.join(signed, "node")
        .join(signed.toDF("leader", "leader_signature"), "leader")
        .where(shared_minima("signature", "leader_signature") >= FEWEST_SHARED)
        .select("leader", "node")
    )
    links = (
        pairs.join(texts, "node")
        .join(texts.toDF("leader", "leader_text"), "leader")
        .where(similar("leader_text", "text"))
        .select(F.col("leader").alias("a"), F.col("node").alias("b"))
    )
    links = _stored(links, folder, "links")
    components = connected_components(links)
    components = connected_components(links.union(_crowd_links(buckets, components, texts, folder)))

    grouped = _component_of(nodes.select("content", "node"), components).select("content", "component")
    return (
        sketches.select("id", "n_shingles", "content")
        .join(grouped, "content", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
        .select(F.col("id").alias(id), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
