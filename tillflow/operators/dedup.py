"""Deduplication of deliveries by the transaction-id attribute, before parsing.

The key is the attribute ``id`` compared as exact text.  A delivery without a
usable id (no attribute, NULL or empty value, NULL attributes) is keyed by its
own message id instead, so it always passes and only an exact redelivery of
the same message collapses.  The two key spaces carry different prefixes so
that an id can never collide with a message id.  Payloads are not compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HORIZON = "10 minutes"
DEFAULT_HORIZON_SECONDS = 600
ID_ATTRIBUTE = "id"


def usable_id(attributes: str = "attributes", id_attr: str = ID_ATTRIBUTE) -> Column:
    """The ``id_attr`` attribute when it is non-NULL and non-empty, else NULL."""
    value = F.try_element_at(F.col(attributes), F.lit(id_attr))
    return F.when(value != F.lit(""), value)


def dedup_key(id_attr: str = ID_ATTRIBUTE, attributes: str = "attributes", message_id: str = "message_id") -> Column:
    uid = usable_id(attributes, id_attr)
    return F.when(uid.isNotNull(), F.concat(F.lit("i:"), uid)).otherwise(F.concat(F.lit("m:"), F.col(message_id)))


KEY = "_dedup_key"


def first_per_key(rows: DataFrame, key: str = KEY) -> DataFrame:
    """One row per ``key``: the earliest publish_time, ties broken by the smallest message_id.

    The survivor is chosen by an aggregate rather than a window so that
    partial aggregation collapses repeats inside each input partition before
    the shuffle: a key holding a large share of all rows still sends one row
    per map task.  The key column is dropped.
    """
    columns = [c for c in rows.columns if c != key]
    survivors = rows.groupBy(key).agg(
        F.min_by(F.struct(*columns), F.struct("publish_time", "message_id")).alias("_row")
    )
    return survivors.select("_row.*")


def dedup_by_id(messages: DataFrame, id_attr: str = ID_ATTRIBUTE) -> DataFrame:
    """Batch deduplication over the whole input as one horizon.

    For each key the survivor is the delivery with the earliest publish_time,
    ties broken by the smallest message_id (see ``first_per_key``).  Adds
    column ``id`` (the usable id or NULL).
    """
    keyed = messages.withColumn(KEY, dedup_key(id_attr))
    return first_per_key(keyed).withColumn("id", usable_id(id_attr=id_attr))


def dedup_by_id_stream(messages: DataFrame, horizon: str = DEFAULT_HORIZON, id_attr: str = ID_ATTRIBUTE) -> DataFrame:
    """Streaming deduplication with a processing-time horizon.

    Each delivery is stamped with ``arrival_time``, the micro-batch time, and
    deduplicated within ``horizon`` of it: an id seen earlier in the run within
    that time is dropped however old its publish_time, and an unseen id is
    never dropped for being old.  Keys are kept in the state store of the
    consuming query's checkpoint, so a restart neither re-admits a passed id
    nor drops an unseen one.  ``arrival_time`` is fixed per micro-batch and is
    replayed unchanged when a failed batch is retried, which makes it a stable
    processing time for the outputs.
    """
    return (
        messages.withColumn("arrival_time", F.current_timestamp())
        .withColumn(KEY, dedup_key(id_attr))
        .withWatermark("arrival_time", horizon)
        .dropDuplicatesWithinWatermark([KEY])
        .drop(KEY)
        .withColumn("id", usable_id(id_attr=id_attr))
    )


def dedup_within_event_time(
    messages: DataFrame, horizon_seconds: float = DEFAULT_HORIZON_SECONDS, id_attr: str = ID_ATTRIBUTE
) -> DataFrame:
    """Batch deduplication by id within an event-time horizon on publish_time.

    A delivery is a repeat when another delivery of the same id was
    published at most ``horizon_seconds`` before it (at the same time, the
    smaller message id comes first); an id unseen for longer than the horizon
    is forgotten, and its next delivery passes again.  Deliveries without a
    usable id all pass; rows repeating a message id are one delivery.

    Exact and skew-proof without ordering a whole id: deliveries in one time
    bucket, one horizon wide, are less than a horizon apart, so only the
    first delivery of each (id, bucket) can survive, and it survives when the
    previous non-empty bucket's last delivery is more than a horizon earlier.
    Buckets are folded by an aggregate; only the per-bucket summaries, whose
    number is bounded by time span over horizon, are ordered per id.
    """
    horizon_micros = int(round(horizon_seconds * 1_000_000))
    columns = messages.columns
    with_id = messages.withColumn("id", usable_id(id_attr=id_attr))
    keyed = with_id.where(F.col("id").isNotNull()).withColumn("_t", F.unix_micros("publish_time"))
    buckets = keyed.groupBy("id", F.floor(F.col("_t") / F.lit(horizon_micros)).alias("_bucket")).agg(
        F.min_by(F.struct(*columns), F.struct("publish_time", "message_id")).alias("_row"),
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
    )
    previous = F.lag("_last").over(Window.partitionBy("id").orderBy("_bucket"))
    survivors = (
        buckets.withColumn("_previous", previous)
        .where(F.col("_previous").isNull() | (F.col("_first") - F.col("_previous") > F.lit(horizon_micros)))
        .select("_row.*", "id")
    )
    without_id = with_id.where(F.col("id").isNull()).dropDuplicates(["message_id"])
    return survivors.unionByName(without_id)


def dedup_by_event_time(messages: DataFrame, horizon: str = DEFAULT_HORIZON, id_attr: str = ID_ATTRIBUTE) -> DataFrame:
    """Streaming deduplication within an event-time horizon on publish_time.

    An id is remembered until the watermark, ``horizon`` behind the latest
    publish_time seen, passes its first delivery; a later redelivery is then
    admitted again.  State stays bounded by the horizon.  As with any
    watermark, a delivery published further behind the watermark than the
    horizon is treated as late and dropped by Spark; use
    ``dedup_by_id_stream`` where no delivery may be lost.
    """
    return (
        messages.withColumn(KEY, dedup_key(id_attr))
        .withWatermark("publish_time", horizon)
        .dropDuplicatesWithinWatermark([KEY])
        .drop(KEY)
        .withColumn("id", usable_id(id_attr=id_attr))
    )
