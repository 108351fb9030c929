"""The loyalty job over a bounded set of messages: backfills and reprocessing.

Steps: deduplicate by id, parse and validate, attach loyalty data, and append
to the event-history, tier-history and dead-letter tables.

Routing runs before the dedup shuffle.  It is a per-row function, so the
survivors are the same either way, but the shuffle then carries the extracted
fields of valid messages instead of their whole payloads (only rejected
messages keep their bytes), several times less data.  The streaming job does
the same, and ``enrich_and_project`` is shared by both.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.dedup import ID_ATTRIBUTE, KEY, dedup_key, first_per_key
from tillflow.operators.history import dead_letters, event_history, tier_history
from tillflow.operators.loyalty import enrich_loyalty_constant, enrich_loyalty_keyed
from tillflow.operators.transactions import (
    HEADER_PATHS,
    RECEIPT_PATHS,
    header_field,
    receipt_field,
    route_messages,
    sale_lines,
)
from tillflow.session import run_folder
from tillflow.schemas import DEAD_LETTERS, EVENT_HISTORY, TIER_HISTORY
from tillflow.sinks.tables import append_dead_letters, append_event_history, append_tier_history, replace_batch


@dataclass(frozen=True)
class Targets:
    """Where the three tables live: storage paths or catalog table names."""

    event_history: str
    tier_history: str
    dead_letters: str

    @classmethod
    def under(cls, folder: str, prefix: str = "pos") -> Targets:
        return cls(
            f"{folder}/{prefix}_loyalty_event_history",
            f"{folder}/{prefix}_loyalty_tier_history",
            f"{folder}/deadletter_table",
        )

    @classmethod
    def in_database(cls, database: str, prefix: str = "pos") -> Targets:
        """Catalog tables of ``database``; deployments with other prefixes share its dead-letter table."""
        return cls(
            f"{database}.{prefix}_loyalty_event_history",
            f"{database}.{prefix}_loyalty_tier_history",
            f"{database}.deadletter_table",
        )


@dataclass
class Outputs:
    """The three output frames of one run, projected from one routed frame.

    ``cached`` is that frame: valid rows and rejected messages, told apart by
    ``reject_reason``; it is cached unless the caller asked not to.
    """

    events: DataFrame
    tiers: DataFrame
    letters: DataFrame
    cached: DataFrame

    def release(self) -> None:
        self.cached.unpersist()


def routed_rows(messages: DataFrame) -> DataFrame:
    """Each message routed, in one projection of its single parse.

    Valid rows carry the ten fields and the sale lines; rejected rows carry
    the original attributes and payload instead.  Keeping both kinds in one
    frame, rather than a union of two filtered branches, means every payload
    is parsed exactly once.
    """
    routed = route_messages(messages)
    ok = F.col("reject_reason").isNull()
    carried = [c for c in ("arrival_time", KEY) if c in messages.columns]
    return routed.select(
        "message_id",
        "publish_time",
        "reject_reason",
        *carried,
        *[F.when(ok, header_field(name)).alias(name) for name in HEADER_PATHS],
        *[F.when(ok, receipt_field(name)).alias(name) for name in RECEIPT_PATHS],
        F.when(ok, sale_lines()).alias("line_items"),
        F.when(~ok, F.col("attributes")).alias("attributes"),
        F.when(~ok, F.col("payload")).alias("payload"),
    )


def route_and_dedup(messages: DataFrame, id_attr: str = ID_ATTRIBUTE, columns: Sequence[str] | None = None) -> DataFrame:
    """Routed rows (see ``routed_rows``) of the messages that survive dedup by id.

    The dedup key is taken from the attributes first, the rows are routed
    map-side, and only then are they shuffled to pick one survivor per key.
    With ``columns``, only these are extracted and shuffled, besides
    message_id, publish_time and reject_reason.
    """
    rows = routed_rows(messages.withColumn(KEY, dedup_key(id_attr)))
    if columns is not None:
        rows = rows.select(KEY, "message_id", "publish_time", "reject_reason", *columns)
    return first_per_key(rows)


def enrich_and_project(
    rows: DataFrame,
    now: dt.datetime | Column | None = None,
    prepared_responses: DataFrame | None = None,
    cache: bool = True,
    durable: bool = False,
) -> Outputs:
    """Build the three output frames from routed rows, attaching loyalty data to the tier rows.

    The three writes read the routed rows once more each instead of routing
    again.  By default these are cached, and a lost executor recomputes its
    blocks from the input.  With ``durable`` they are written as Parquet to
    the shared folder instead: a long backfill that loses executors rereads
    those files rather than redoing the dedup and the parse, and each write
    reads only its own columns.  With ``prepared_responses`` the loyalty
    lookup is a left join on barcode, which only valid rows take part in.
    """
    if durable:
        spark = rows.sparkSession
        folder = run_folder(spark, "routed")
        rows.write.parquet(folder)
        rows = spark.read.schema(rows.schema).parquet(folder)
    elif cache:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    good = rows.where(F.col("reject_reason").isNull())
    return Outputs(
        events=event_history(good, now),
        tiers=tier_rows(good, now, prepared_responses),
        letters=dead_letters(rows.where(F.col("reject_reason").isNotNull())),
        cached=rows,
    )


def tier_rows(
    good: DataFrame, now: dt.datetime | Column | None = None, prepared_responses: DataFrame | None = None
) -> DataFrame:
    """Tier-history rows of valid routed rows: with the fixed response, or each with its own."""
    columns = ["message_id", "barcode", *[c for c in ("arrival_time",) if c in good.columns]]
    if prepared_responses is None:
        return tier_history(enrich_loyalty_constant(good.select(*columns), now))
    return tier_history(enrich_loyalty_keyed(good.select(*columns), prepared_responses, now))


def process_messages(
    messages: DataFrame,
    now: dt.datetime | Column | None = None,
    prepared_responses: DataFrame | None = None,
    cache: bool = True,
    durable: bool = False,
) -> Outputs:
    """Route already deduplicated messages and build the three output frames."""
    return enrich_and_project(routed_rows(messages), now, prepared_responses, cache, durable)


def run_batch_job(
    messages: DataFrame,
    targets: Targets,
    now: dt.datetime | None = None,
    prepared_responses: DataFrame | None = None,
    durable: bool = True,
    run_id: str | None = None,
) -> None:
    """Deduplicate, validate, enrich and append once over ``messages`` (envelope rows).

    The routed rows are written to the shared folder (``durable``) before the
    three writes, so that their inputs survive executor loss without
    recomputation.  ``now`` stamps all rows of the run; it defaults to the
    current time.

    Without ``run_id`` the rows are plain appends to unpartitioned tables.
    With it, each table gets the rows as partition ``(stream_id=run_id,
    batch_id=0)``, the layout of the streaming tables: a run that fails
    between its writes can be rerun with the same ``run_id`` and replaces
    only its own rows, and backfills can share tables with a stream.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    outputs = enrich_and_project(route_and_dedup(messages), now, prepared_responses, durable=durable)
    try:
        if run_id is None:
            append_event_history(outputs.events, targets.event_history)
            append_tier_history(outputs.tiers, targets.tier_history)
            append_dead_letters(outputs.letters, targets.dead_letters)
        else:
            replace_batch(outputs.events, targets.event_history, EVENT_HISTORY, run_id, 0)
            replace_batch(outputs.tiers, targets.tier_history, TIER_HISTORY, run_id, 0)
            replace_batch(outputs.letters, targets.dead_letters, DEAD_LETTERS, run_id, 0)
    finally:
        outputs.release()
