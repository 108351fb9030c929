"""Remove long substrings that a corpus repeats, by sorting suffixes in blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tillflow.llm.anchors import LENGTH, anchor_runs
from tillflow.session import run_folder

BLOCK_BYTES = 2 << 20  # of text whose suffixes a task sorts at a time; that takes about 50 times as much memory
PERIOD = 32
# A difference cover of PERIOD: any two places have a common shift under PERIOD
# that takes both to sampled places.  0 to 5 and the multiples of 6 are one.
COVER = np.array(sorted({*range(6), *range(0, PERIOD + 1, 6), PERIOD - 1} - {PERIOD}))
SHIFT = np.array([[min(k for k in range(PERIOD) if (a + k) % PERIOD in COVER and (b + k) % PERIOD in COVER) for b in range(PERIOD)] for a in range(PERIOD)])
SAMPLE_DEPTH = 4 * PERIOD


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """The order of rows by ``keys``, equal rows sharing a rank."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


class Suffixes:
    """Compares suffixes of a block to the depth of LENGTH bytes in constant time."""

    def __init__(self, text: np.ndarray):
        padded = np.concatenate([text, np.zeros(LENGTH + SAMPLE_DEPTH + PERIOD, np.uint8)])
        self.words = np.zeros(len(padded) - 7, np.uint64)  # the eight bytes from each place on
        for i in range(8):
            self.words |= padded[i : len(self.words) + i].astype(np.uint64) << np.uint64(56 - 8 * i)
        # Ranks of the sampled suffixes, by their first 32 bytes, then 64, then
        # 128: a sampled place plus a multiple of PERIOD is sampled too.
        periods = len(text) // PERIOD + 1
        places = (np.arange(periods)[:, None] * PERIOD + COVER).ravel()
        ranks = _ranks(*(self.words[places + i] for i in range(0, PERIOD, 8))).reshape(periods, -1)
        for step in (1, 2):
            later = np.full_like(ranks, -1)
            later[:-step] = ranks[step:]
            ranks = _ranks(ranks.ravel(), later.ravel()).reshape(periods, -1)
        self.rank = np.full(periods * PERIOD, -1, np.int32)
        self.rank[places] = ranks.ravel()

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the LENGTH bytes from ``a`` and from ``b`` on are equal.

        Ranks answer for SAMPLE_DEPTH bytes from the common shift on, and again
        as far on as stays within LENGTH; whole words answer for both ends.
        """
        shift = SHIFT[a % PERIOD, b % PERIOD]
        onward = shift + (LENGTH - SAMPLE_DEPTH - shift) // PERIOD * PERIOD
        same = (self.rank[a + shift] == self.rank[b + shift]) & (self.rank[a + onward] == self.rank[b + onward])
        for at in (*range(0, PERIOD, 8), *range(LENGTH - PERIOD, LENGTH, 8)):
            same &= self.words[a + at] == self.words[b + at]
        return same


def repeated_places(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of ``places`` begin LENGTH bytes that begin at another of them too.

    Places are sorted by the first and last eight of these bytes.  Among those
    that tie, all are compared with the first; those unlike it tie anew.
    """
    suffixes = Suffixes(text)
    repeated = np.zeros(len(places), bool)
    first, last = suffixes.words[places], suffixes.words[places + LENGTH - 8]
    rows = np.lexsort((last, first))
    group = np.cumsum(np.r_[True, (first[rows[1:]] != first[rows[:-1]]) | (last[rows[1:]] != last[rows[:-1]])][: len(rows)])
    while len(rows):
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        leaders = np.repeat(rows[starts], np.diff(starts, append=len(rows)))
        follows = rows != leaders
        same = suffixes.equal(places[rows], places[leaders]) & follows
        repeated[rows[same]] = repeated[leaders[same]] = True
        left = follows & ~same
        rows, group = rows[left], group[left]
    return repeated


SEGMENT = StructType([StructField("anchor", LongType()), StructField("content", LongType())])
SPAN = StructType([*SEGMENT.fields, StructField("start", IntegerType()), StructField("end", IntegerType())])


def _sort_block(block: pd.DataFrame) -> pd.DataFrame:
    """Spans of repeated bytes in each of a block's segments, as far as other segments show them."""
    sizes = block["bytes"].map(len).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    windows = sizes - LENGTH + 1
    segment = np.repeat(np.arange(len(block)), windows)
    within = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    found = repeated_places(np.frombuffer(b"".join(block["bytes"]), np.uint8), offsets[segment] + within)
    segment, within = segment[found], within[found]
    new = np.flatnonzero((np.diff(segment, prepend=-1) != 0) | (np.diff(within, prepend=-1) != 1))
    last = np.r_[new[1:] - 1, len(segment) - 1][: len(new)]
    rows = block.iloc[segment[new]]
    return pd.DataFrame(
        {"anchor": rows["anchor"].to_numpy(), "content": rows["content"].to_numpy(), "start": within[new], "end": within[last] + LENGTH}
    )


def _sort_blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort suffixes block by block; rows come in order of their anchor, and no anchor is split."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += int(batch["bytes"].map(len).sum())
        if size > BLOCK_BYTES:
            rows = pd.concat(held, ignore_index=True)
            open_ = rows["anchor"] == rows["anchor"].iloc[-1]
            if not open_.all():
                yield _sort_block(rows[~open_])
            held, size = [rows[open_]], int(rows["bytes"][open_].map(len).sum())
    if held and len(rows := pd.concat(held, ignore_index=True)):
        yield _sort_block(rows)


RUN = StructType([StructField("id", LongType()), *SEGMENT.fields, StructField("first", IntegerType()), StructField("windows", IntegerType())])


def _runs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = [(id, *run) for id, text in zip(batch["id"], batch["bytes"]) for run in anchor_runs(text)]
        if parts:
            ids, *columns = zip(*parts)
            counts = [len(column) for column in columns[0]]
            yield pd.DataFrame(dict(zip(RUN.names, [np.repeat(np.array(ids, np.int64), counts), *map(np.concatenate, columns)])))


REST = StructType([StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept", BinaryType())])


@F.pandas_udf(REST)
def cut_out(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """What is left of each text without its spans, which may overlap or touch."""
    rows = []
    for text, found in zip(texts, spans):
        kept, at, removed, runs = [], 0, 0, 0
        for start, end in sorted((s["start"], s["end"]) for s in found) if found is not None else ():
            if start > at or not runs:
                kept.append(text[at:start])
                runs, at = runs + 1, start
            removed += max(0, end - at)
            at = max(at, end)
        rows.append((removed, runs, b"".join([*kept, text[at:]])))
    return pd.DataFrame(rows, columns=REST.names)


def remove_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text without the bytes of any LENGTH-byte string that also starts elsewhere.

    Elsewhere is any other place of the corpus, the same text included; strings
    do not cross texts, and all are judged on the texts as given.  Returns id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept (the bytes left):
    one row per input row.  NULL is an empty text.  Ids are unique integers; a
    row whose id is NULL keeps all its bytes.

    Strings are looked for where their anchor repeats.  Runs of them that are
    equal as a whole are repeats already.  One of each kind of run goes to
    the suffix sort, which finds what kinds with the same anchor share.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "repeats")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("bytes"))
    runs = stored(texts.where((F.octet_length("bytes") >= LENGTH) & F.col("id").isNotNull()).mapInPandas(_runs, RUN), "runs")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("runs"), (F.min("content") < F.max("content")).alias("mixed")).where("runs > 1")
    # Stored first, the anchors join as a plain table, so that adaptive execution can split a very common one.
    runs = stored(runs.join(stored(anchors.drop("runs"), "anchors"), "anchor"), "repeated")

    kinds = runs.where("mixed").groupBy("anchor", "content").agg(F.count("*").alias("runs"), F.min(F.struct("id", "first", "windows")).alias("at"))
    kinds = stored(kinds, "kinds")
    sought: Column = F.collect_list(F.struct("anchor", "content", "at.first", "at.windows"))
    segments = (
        texts.join(kinds.groupBy(F.col("at.id").alias("id")).agg(sought.alias("runs")), "id")
        .select(
            F.explode(
                F.transform(
                    "runs",
                    lambda r: F.struct(r.anchor.alias("anchor"), r.content.alias("content"), F.substring("bytes", r.first + 1, r.windows + LENGTH - 1).alias("bytes")),
                )
            ).alias("s")
        )
        .select("s.*")
    )
    partial = segments.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_sort_blocks, SPAN)
    whole = kinds.where("runs > 1").select("anchor", "content", F.lit(0).alias("start"), (F.col("at.windows") + LENGTH - 1).alias("end"))
    spans = runs.where("mixed").join(partial.union(whole), ["anchor", "content"])
    spans = spans.select("id", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end")).union(
        runs.where("not mixed").select("id", "first", F.col("first") + F.col("windows") + LENGTH - 1)
    )
    found = spans.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return (
        texts.join(found, "id", "left")
        .select("id", F.octet_length("bytes").cast("long").alias("n_bytes"), cut_out("bytes", "spans").alias("rest"))
        .select(F.col("id").alias(id), "n_bytes", "rest.*")
    )
