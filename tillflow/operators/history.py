"""Projections onto the three output tables: event history, tier history, dead letters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.text import now_column, utf8_text
from tillflow.operators.transactions import header_columns, receipt_columns, sale_lines
from tillflow.schemas import DEAD_LETTERS, EVENT_HISTORY, TIER_HISTORY

EVENT_FIELDS = [f.name for f in EVENT_HISTORY.fields]


def transaction_rows(valid: DataFrame) -> DataFrame:
    """Valid routed rows reduced to their extracted fields.

    Keeps message_id, publish_time, the ten header and payment fields and the
    nested sale lines, and drops the parsed document and the payload, so
    that later joins and caches carry only what the tables need.
    """
    return valid.select(
        "message_id",
        "publish_time",
        *header_columns(),
        *receipt_columns(),
        sale_lines().alias("line_items"),
        *[c for c in valid.columns if c == "arrival_time"],
    )


def event_history(transactions: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """One row per transaction in table order; processedTime is ``now`` in milliseconds."""
    return transactions.select(
        *[
            (now_column(now) if name == "processedTime" else F.col(name)).alias(name)
            for name in EVENT_FIELDS
        ]
    ).select(*[F.col(f.name).cast(f.dataType) for f in EVENT_HISTORY.fields])


def tier_history(enriched: DataFrame) -> DataFrame:
    """One row per enriched transaction: six loyalty fields and the event time.

    gender and the raw response stay on the enriched frame and are not
    written.  A row is written whether or not the tier moved.
    """
    return enriched.select(*[F.col(f.name).cast(f.dataType) for f in TIER_HISTORY.fields])


def dead_letters(rejected: DataFrame) -> DataFrame:
    """Rejected messages as dead-letter rows, raw bytes kept.

    attributes become (key, value) records sorted by key, [] for NULL;
    payloadString is the payload decoded as UTF-8 with invalid sequences
    replaced; payloadBytes is the payload unchanged and is the authoritative
    copy.  Payloads can hold card data and signatures; the table must be
    access-controlled like the raw feed.
    """
    return rejected.select(
        F.array_sort(F.coalesce(F.map_entries("attributes"), F.array())).alias("attributes"),
        utf8_text("payload").alias("payloadString"),
        F.col("payload").alias("payloadBytes"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in DEAD_LETTERS.fields])
