"""Exact deduplication: Grace hash partitioning and full comparison of contents."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20  # of distinct texts that a task holds at once
FAN_OUT_BITS = 4  # a bucket that does not fit is dealt to 2**4 files


def first_equals(contents: list[bytes], hashes: np.ndarray) -> np.ndarray:
    """For each row the row that stands for its content, by an open-addressing table.

    Every round, rows whose slot is free claim it, then all rows compare their
    whole content with the slot's holder; those that differ go one slot on.
    """
    mask = (1 << max(4, (2 * len(contents)).bit_length())) - 1
    table = np.full(mask + 1, -1, np.int64)
    stands = np.empty(len(contents), np.int64)
    rows, slots = np.arange(len(contents)), (hashes ^ (hashes >> 32)) & mask
    while len(rows):
        free = table[slots] == -1
        table[slots[free]] = rows[free]
        holders = table[slots]
        same = hashes[holders] == hashes[rows]
        same[same] = [contents[a] == contents[b] for a, b in zip(holders[same].tolist(), rows[same].tolist())]
        stands[rows[same]] = holders[same]
        rows, slots = rows[~same], (slots[~same] + 1) & mask
    return stands


def collapse(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row per distinct content, with the largest id and the number of its rows."""
    rows = pa.Table.from_batches(batches)
    stands = first_equals(rows["text"].cast(pa.large_binary()).to_pylist(), rows["hash"].to_numpy())
    merged = pa.table({"row": stands, "keep": rows["keep"], "size": rows["size"]}).group_by("row").aggregate([("keep", "max"), ("size", "sum")])
    texts = rows.select(["hash", "text"]).take(merged["row"])
    whole = pa.table([*texts.columns, merged["keep_max"], merged["size_sum"]], names=["hash", "text", "keep", "size"])
    return whole.cast(batches[0].schema).combine_chunks().to_batches(max_chunksize=None)[0]


def collapse_nearby(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse copies within a task's input before it is shuffled, a bucket's worth at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held += [batch] if batch.num_rows else []
        if sum(b.nbytes for b in held) > BUCKET_BYTES:
            yield collapse(held)
            held = []
    if held:
        yield collapse(held)


def collapse_bucket(batches: Iterable[pa.RecordBatch], level: int = 0) -> Iterator[pa.RecordBatch]:
    """Collapse a bucket of any size; one that does not fit is dealt to files by further hash bits."""
    held: list[pa.RecordBatch] = []
    batches = iter(batches)
    for batch in batches:
        held += [batch] if batch.num_rows else []
        if sum(b.nbytes for b in held) <= BUCKET_BYTES:
            continue
        held = [collapse(held)]
        if held[0].nbytes > BUCKET_BYTES // 2 and held[0].num_rows > 1 and level < 64 // FAN_OUT_BITS:
            yield from _deal(chain(held, batches), level)
            return
    if held:
        yield collapse(held)


def _deal(batches: Iterable[pa.RecordBatch], level: int) -> Iterator[pa.RecordBatch]:
    with tempfile.TemporaryDirectory() as folder:  # the task's own spill files, gone when it ends
        files: dict[int, pa.RecordBatchFileWriter] = {}
        for batch in batches:
            parts = (batch["hash"].to_numpy() >> (FAN_OUT_BITS * level)) & ((1 << FAN_OUT_BITS) - 1)
            for part in np.unique(parts).tolist():
                if part not in files:
                    files[part] = pa.ipc.new_stream(os.path.join(folder, str(part)), batch.schema)
                files[part].write_batch(batch.take(pa.array(np.flatnonzero(parts == part))))
        for file in files.values():
            file.close()
        for part in files:
            with pa.ipc.open_stream(os.path.join(folder, str(part))) as stored:
                yield from collapse_bucket(stored, level + 1)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in collapse_bucket(batches):
        digests = [hashlib.sha256(text).hexdigest() for text in batch["text"].cast(pa.large_binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.string()), batch["keep"], batch["size"]], names=["text_sha256", "keep_id", "group_size"])


def find_copies(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document the one that stays of all with the same text, that with the largest id.

    Returns id, keep_id, group_size, kept and text_sha256: one row per input
    row.  NULL counts as the empty text.  NULL ids are the smallest; of texts
    that only have NULL ids none is kept.  Rows that repeat the staying id with
    the same text are all marked as kept.

    Copies are collapsed where they are read, then by hash partition, so a
    group of any size reaches each task as a few rows.  Once full contents have
    been compared, their SHA-256 digests carry the answer back to the documents;
    there, adaptive execution splits the partition of a very large group.
    """
    content = F.coalesce(text, F.lit(""))
    rows = documents.select(F.xxhash64(content).alias("hash"), content.alias("text"), F.col(id).alias("keep"), F.lit(1).cast("long").alias("size"))
    key = rows.schema["keep"].dataType.simpleString()
    groups = (
        rows.mapInArrow(collapse_nearby, rows.schema)
        .repartition("hash")
        .mapInArrow(_digests, f"text_sha256 string, keep_id {key}, group_size long")
    )
    return (
        documents.select(F.col(id), F.sha2(content, 256).alias("text_sha256"))
        .join(groups, "text_sha256")
        .select(id, "keep_id", "group_size", F.coalesce(F.col(id) == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256")
    )
