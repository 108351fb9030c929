"""Shuffle records uniformly and cut them into shards, with two passes over the data."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

BUCKET_BYTES = 64 << 20  # of text in a bucket, which one task shuffles in memory


def _shuffle_bucket(batches: Iterable[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Put one bucket's records in random order; ``place`` numbers them."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    records = pa.Table.from_batches(batches)
    # Records arrive in any order; sorted first, they are shuffled alike in every run.
    arranged = np.argsort(records["hash"].to_numpy(), kind="stable")
    bucket = records["bucket"][0].as_py()
    np.random.default_rng([seed, bucket]).shuffle(arranged)  # numpy shuffles by Fisher and Yates's method
    shuffled = records.take(pa.array(arranged)).append_column("place", pa.array(np.arange(len(arranged))))
    yield from shuffled.to_batches(max_chunksize=2000)


def shuffle_into_shards(records: DataFrame, shards: int, size_of: str = "text", key: Sequence[str] = ("doc_id", "text"), seed: int = 0) -> DataFrame:
    """All records in one random order, cut into shards whose row counts differ by one at most.

    Returns ``record`` (the whole input row), ``shard`` (from 0) and ``slot``
    (the place in the shard, without gaps from 0).  The same rows and seed give
    the same order, whatever the partitions.

    First, records are scattered over buckets by a seeded hash of ``key``; there
    are as many buckets as keep each at BUCKET_BYTES of ``size_of``.  Then each
    bucket is shuffled in memory.  Records equal in the whole key share a
    bucket, so the key should tell most rows apart; NULLs in it are values like
    others.
    """
    spark = records.sparkSession
    total, size = records.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(size_of)), F.lit(0))).first()
    buckets = max(shards, -(-size // BUCKET_BYTES))
    hashed = records.select(F.struct("*").alias("record"), F.xxhash64(F.lit(seed), *key).alias("hash"))
    scattered = hashed.withColumn("bucket", F.pmod("hash", F.lit(buckets)).cast("int"))

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = scattered.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    shuffled = scattered.repartitionById(buckets, F.col("bucket")).mapInArrow(
        lambda batches: _shuffle_bucket(batches, seed), StructType([*scattered.schema, *StructType().add("place", LongType())])
    )
    # One row of two numbers per bucket: broadcasting them takes 16 bytes for each BUCKET_BYTES of text.
    placed = shuffled.join(F.broadcast(starts), "bucket").withColumn("at", F.col("start") + F.col("place"))
    shard = F.expr(f"cast(at * {shards} div {max(total, 1)} as int)")
    return placed.withColumn("shard", shard).select(
        "record", "shard", F.expr(f"at - (shard * {total}L + {shards - 1}) div {shards}").alias("slot")
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write each shard's records to a folder ``shard=N`` under ``path``, which must not exist.

    Buckets lie in order within the shards, so a bucket's task writes one file
    or, where a shard ends, two.
    """
    shuffled.select("shard", "slot", "record").write.partitionBy("shard").parquet(path)
