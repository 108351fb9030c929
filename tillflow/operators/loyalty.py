"""Loyalty enrichment: attach a loyalty engine response to each valid transaction.

A response is a JSON document whose object ``Loyalty`` holds seven fields,
read in this order::

    party_id, loyalty_acct_id, gender, loyalty_member_status,
    loyalty_member_current_tier, loyalty_member_previous_tier, loyalty_event_type

The fields are filled in order and filling stops at the first absent one:
field k takes its value only when fields 1 to k are all present, and the
first absent field and every later one are ''.  A JSON null counts as
present and gives NULL.  No response, an unparsable one, or ``Loyalty``
absent or not an object leaves all seven ''.  ``loyalty_event_time`` is the
run time when all seven are set, else NULL.  Enrichment never drops or
repeats a transaction.

Two forms exist.  The constant form gives every transaction the same fixed
response, for deployments without a connected loyalty engine.  The keyed form looks up
each transaction's own response by its receipt barcode in a response table,
reduced first to the latest answer per barcode.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json import ROOT, present, text_at, with_parsed
from tillflow.functions.keys import answer_key, lookup_key
from tillflow.functions.text import now_column

# Name of the join-key column of the keyed lookup.
LOOKUP = "_lookup"

LOYALTY_FIELDS = (
    "party_id",
    "loyalty_acct_id",
    "gender",
    "loyalty_member_status",
    "loyalty_member_current_tier",
    "loyalty_member_previous_tier",
    "loyalty_event_type",
)

# The fixed loyalty response of the constant form, byte for byte.
CONSTANT_RESPONSE = (
    '{"Loyalty":{"party_id":"34","loyalty_acct_id":"7373","gender":"Female",'
    '"loyalty_member_status":"Active","loyalty_member_current_tier":"Platinum",'
    '"loyalty_member_previous_tier":"Gold","loyalty_event_type":"Order_Placed"}}'
)


def loyalty_values(doc: str = "loyalty_doc") -> list[Column]:
    """The seven fields by the prefix rule, plus ``fields_set`` (0 to 7)."""
    columns = []
    all_before = F.lit(True)
    count = F.lit(0)
    for name in LOYALTY_FIELDS:
        all_before = all_before & present(doc, ROOT, "Loyalty", name)
        columns.append(F.when(all_before, text_at(doc, ROOT, "Loyalty", name)).otherwise(F.lit("")).alias(name))
        count = count + all_before.cast("int")
    columns.append(count.alias("fields_set"))
    return columns


def parse_response(df: DataFrame, response: str = "response") -> DataFrame:
    """Add the seven loyalty fields and ``fields_set`` read from a response text column."""
    parsed = with_parsed(df, F.col(response), "loyalty_doc")
    return parsed.select(*df.columns, *loyalty_values("loyalty_doc"))


def latest_loyalty_response(responses: DataFrame) -> DataFrame:
    """One row per barcode: the latest response and the number of responses.

    The chosen row has the greatest response_time; among ties, the greatest
    response text, a NULL response lowest.  The response is returned as
    given, even when NULL, empty or not JSON.  The choice is an aggregate, so
    partial aggregation shrinks a very frequent barcode (a shared house
    account) inside each map task before the shuffle.
    """
    return responses.groupBy("barcode").agg(
        F.max(F.struct("response_time", "response")).alias("_latest"),
        F.count(F.lit(1)).alias("responses"),
    ).select("barcode", "_latest.response_time", "_latest.response", "responses")


def _enriched_columns(now: dt.datetime | Column | None) -> list[Column]:
    time = now_column(now)
    return [
        *[F.col(name) for name in LOYALTY_FIELDS],
        F.when(F.col("fields_set") == len(LOYALTY_FIELDS), time).alias("loyalty_event_time"),
    ]


def enrich_loyalty_constant(valid: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Every valid row gets the fixed response; the parse folds into constants."""
    with_doc = valid.select("*", F.try_parse_json(F.lit(f"[{CONSTANT_RESPONSE}]")).alias("loyalty_doc"))
    filled = with_doc.select(*valid.columns, *loyalty_values("loyalty_doc"))
    return filled.select(*valid.columns, *_enriched_columns(now))


def prepare_responses(responses: DataFrame) -> DataFrame:
    """Latest response per barcode with its fields parsed, ready to join on barcode."""
    latest = latest_loyalty_response(responses)
    return parse_response(latest, "response").select("barcode", "response", *LOYALTY_FIELDS, "fields_set")


def response_snapshot(responses: DataFrame, folder: str, buckets: int | None = None) -> DataFrame:
    """Prepared responses keyed for the lookup, written once as a table bucketed on that key.

    A stream joins the same snapshot in every micro-batch.  Written bucketed
    on the join key, the snapshot is shuffled once, when it is written; each
    micro-batch then shuffles only its own rows into the same buckets.  The
    rows are hash-partitioned into the buckets before the write, so each
    task writes one bucket file.  ``folder`` is a new folder in shared
    storage; ``buckets`` defaults to ``spark.sql.shuffle.partitions``.
    """
    spark = responses.sparkSession
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepared = prepare_responses(responses)
    keyed = prepared.select(answer_key().alias(LOOKUP), *[c for c in prepared.columns if c != "barcode"])
    name = f"tillflow_responses_{uuid.uuid4().hex}"
    (
        keyed.repartition(count, LOOKUP)
        .write.format("parquet")
        .bucketBy(count, LOOKUP)
        .sortBy(LOOKUP)
        .option("path", f"{folder.rstrip('/')}/{name}")
        .saveAsTable(name)
    )
    return spark.table(name)


def enrich_loyalty_keyed(
    rows: DataFrame, prepared: DataFrame, now: dt.datetime | Column | None = None, on: str = "barcode"
) -> DataFrame:
    """Each row gets the prepared response of its barcode; rows without one keep ''.

    ``prepared`` comes from ``prepare_responses`` (or ``response_snapshot``)
    and holds at most one row per barcode, so the left join neither drops nor
    repeats a row.  A NULL
    barcode matches nothing.  Rows that cannot match (NULL barcode, or
    rejected messages passing through) are keyed by their own message_id in
    a key space no barcode uses, so they spread over all partitions instead of
    piling into the one partition that NULL keys hash to.  Spark chooses a
    broadcast only when the measured size of the prepared side is under the
    broadcast threshold and a shuffle join otherwise.  In batch jobs adaptive
    execution splits a skewed barcode; in a stream's micro-batches it is off,
    so there the batch's rows of one barcode meet in one task.
    """
    if LOOKUP in prepared.columns:
        answers = prepared
    else:
        answers = prepared.select(answer_key().alias(LOOKUP), *[c for c in prepared.columns if c != "barcode"])
    joined = rows.withColumn(LOOKUP, lookup_key(on)).join(answers, LOOKUP, "left")
    # A matched field that is a JSON null stays NULL; only unmatched rows default to ''.
    matched = F.col("fields_set").isNotNull()
    filled = joined.select(
        *rows.columns,
        *[F.when(matched, F.col(name)).otherwise(F.lit("")).alias(name) for name in LOYALTY_FIELDS],
        F.when(matched, F.col("fields_set")).otherwise(F.lit(0)).alias("fields_set"),
        F.col("response").alias("loyalty_response"),
    )
    return filled.select(*rows.columns, *_enriched_columns(now), "loyalty_response")


def enrich_loyalty(
    valid: DataFrame,
    responses: DataFrame | None = None,
    now: dt.datetime | Column | None = None,
    on: str = "barcode",
) -> DataFrame:
    """Attach loyalty fields: the fixed response, or each row's own from ``responses``.

    ``responses`` holds raw rows (barcode, response_time, response); they are
    reduced to the latest answer per barcode before the lookup.
    """
    if responses is None:
        return enrich_loyalty_constant(valid, now)
    return enrich_loyalty_keyed(valid, prepare_responses(responses), now, on)
