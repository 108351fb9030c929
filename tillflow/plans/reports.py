"""Operational and analytical reports over the job's inputs and outputs.

Every report is a DataFrame function over frames the job already builds
(routed messages, event history, tier history, dead letters, loyalty
responses).  Groupings are aggregates, so partial aggregation shrinks hot
keys (a busy store, a shared house account) in each map task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.json import at, is_object, with_parsed
from tillflow.functions.keys import answer_key, lookup_key
from tillflow.functions.text import iso_date, money, utc_date
from tillflow.operators.dedup import usable_id
from tillflow.operators.loyalty import LOYALTY_FIELDS, latest_loyalty_response, loyalty_values, parse_response
from tillflow.operators.transactions import (
    LINE_ITEMS,
    RECEIPT_PATHS,
    header_field,
    receipt_field,
    receipt_path,
    route_messages,
    sale_lines,
)

MONEY_TYPE = "decimal(28,2)"


# ---------------------------------------------------------------- routing


def reject_reason_counts(routed: DataFrame) -> DataFrame:
    """Deduplicated messages per rejection reason, 'valid' for accepted ones."""
    return routed.groupBy(F.coalesce("reject_reason", F.lit("valid")).alias("reject_reason")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def routing_balance(
    table: DataFrame, deduplicated: DataFrame, events: DataFrame, tiers: DataFrame, letters: DataFrame
) -> DataFrame:
    """One row of counts that shows whether every deduplicated message landed in exactly one output.

    ``table`` is the raw message table, ``deduplicated`` its messages that
    survive dedup, and the others are the three tables that a job wrote.  Each
    is counted on its own, so a row lost or doubled on the way unbalances the
    report.
    """
    counted = {"deduplicated": deduplicated, "event_rows": events, "tier_rows": tiers, "dead_letter_rows": letters}
    stacked = table.agg(F.count(F.lit(1)).alias("rows_in"), F.count_distinct("message_id").alias("deliveries"))
    for name, rows in counted.items():
        stacked = stacked.unionByName(rows.agg(F.count(F.lit(1)).alias(name)), allowMissingColumns=True)
    return stacked.agg(*[F.max(name).cast("bigint").alias(name) for name in ("rows_in", "deliveries", *counted)])


def dead_letter_triage(letters: DataFrame) -> DataFrame:
    """Dead letters re-judged from their raw bytes, counted per rejection reason.

    distinct_payloads counts distinct byte strings by their SHA-256 digest, a
    NULL payload being one value of its own.
    """
    rejudged = route_messages(letters.select(F.col("payloadBytes").alias("payload")))
    return rejudged.groupBy(F.coalesce("reject_reason", F.lit("valid")).alias("reject_reason")).agg(
        F.count(F.lit(1)).alias("letters"),
        F.count_distinct(F.coalesce(F.sha2("payload", 256), F.lit("null"))).alias("distinct_payloads"),
    )


# ---------------------------------------------------------------- deliveries


def _deliveries_with_id(messages: DataFrame) -> DataFrame:
    return messages.select("message_id", "publish_time", usable_id().alias("id")).where(F.col("id").isNotNull())


def duplicate_ids(messages: DataFrame) -> DataFrame:
    """Usable ids carried by two or more distinct message ids, with their publish span."""
    return (
        _deliveries_with_id(messages)
        .groupBy("id")
        .agg(
            F.count_distinct("message_id").alias("deliveries"),
            F.min("publish_time").alias("first_publish"),
            F.max("publish_time").alias("last_publish"),
        )
        .where(F.col("deliveries") >= 2)
    )


def redeliveries_beyond_horizon(messages: DataFrame, horizon_seconds: float = 600.0) -> DataFrame:
    """Ids whose consecutive deliveries were published further apart than the horizon.

    Gaps are taken between consecutive distinct deliveries in publish order,
    in seconds with microsecond precision; only gaps beyond the horizon are
    reported, and such a gap always spans two time buckets one horizon wide
    (two deliveries in one bucket are less than a horizon apart).  So the
    deliveries are first folded per (id, bucket) into their earliest and
    latest time by an aggregate, and only these summaries are ordered per
    id.  Their number is bounded by the time span over the horizon, however
    many deliveries one id has, so no task ever holds a hot id's deliveries.
    """
    horizon_micros = int(round(horizon_seconds * 1_000_000))
    deliveries = _deliveries_with_id(messages).withColumn("_t", F.unix_micros("publish_time"))
    # Copies of one message id share its publish time, hence its bucket, so the
    # per-bucket distinct counts add up to the id's distinct deliveries.
    buckets = deliveries.groupBy("id", F.floor(F.col("_t") / F.lit(horizon_micros)).alias("_bucket")).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count_distinct("message_id").alias("_n")
    )
    ordered = Window.partitionBy("id").orderBy("_bucket")
    gaps = buckets.select(
        "id", "_n", ((F.col("_first") - F.lag("_last").over(ordered)).cast("double") / F.lit(1_000_000.0)).alias("gap")
    )
    beyond_horizon = F.col("gap") > F.lit(horizon_seconds)
    return (
        gaps.groupBy("id")
        .agg(
            F.sum("_n").cast("bigint").alias("deliveries"),
            F.max(F.when(beyond_horizon, F.col("gap"))).alias("max_gap_seconds"),
            F.count(F.when(beyond_horizon, 1)).alias("beyond"),
        )
        .where(F.col("beyond") > 0)
    )


# ---------------------------------------------------------------- documents


def carried_barcodes(routed: DataFrame) -> DataFrame:
    """message_id, barcode, store and SHA-256 payload digest of valid deliveries that carry a barcode."""
    return (
        routed.where(F.col("reject_reason").isNull())
        .select(
            "message_id",
            receipt_field("barcode").alias("barcode"),
            header_field("retailstoreid").alias("retailstoreid"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
        .where(F.col("barcode").isNotNull())
    )


def barcode_collisions(carried: DataFrame) -> DataFrame:
    """Receipt barcodes carried by two or more valid deliveries (rows of ``carried_barcodes``).

    distinct_payloads compares payloads by digest; stores counts distinct
    non-NULL store ids.
    """
    return (
        carried.groupBy("barcode")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("payload_digest").alias("distinct_payloads"),
            F.count_distinct("retailstoreid").alias("stores"),
        )
        .where(F.col("deliveries") >= 2)
    )


def receipt_disagreement(routed: DataFrame) -> DataFrame:
    """Payment fields on which the first and second receipt of a transaction differ.

    Rows are the deliveries whose both receipt requests are objects.
    Comparison is exact; two NULLs agree, NULL and a value differ.
    """
    both = routed.where(
        (F.col("reject_reason").isNull() | F.col("reject_reason").isin("missing_field", "bad_line_items"))
        & is_object("doc", *receipt_path(0))
    )
    pairs = [
        F.struct(
            F.lit(name).alias("field"),
            receipt_field(name, "doc", 0).alias("first_value"),
            receipt_field(name, "doc", 1).alias("second_value"),
        )
        for name in RECEIPT_PATHS
    ]
    exploded = both.select("message_id", F.explode(F.array(*pairs)).alias("d"))
    return exploded.where(~F.col("d.first_value").eqNullSafe(F.col("d.second_value"))).select(
        "message_id", "d.field", "d.first_value", "d.second_value"
    )


def sale_line_drops(routed: DataFrame) -> DataFrame:
    """Valid deliveries whose sale elements outnumber the sale lines kept."""
    sales = at("doc", *LINE_ITEMS, as_type="array<struct<Sale: variant>>")
    counted = routed.where(F.col("reject_reason").isNull()).select(
        "message_id",
        F.size(sales).cast("int").alias("line_elements"),
        F.size(F.filter(sales, lambda x: x["Sale"].isNotNull())).cast("int").alias("sale_elements"),
        F.size(sale_lines()).cast("int").alias("kept_lines"),
    )
    return counted.where(F.col("sale_elements") > F.col("kept_lines"))


def itemcount_mismatch(routed: DataFrame) -> DataFrame:
    """Valid deliveries whose ItemCount text is not the number of kept sale lines."""
    counted = routed.where(F.col("reject_reason").isNull()).select(
        "message_id",
        header_field("itemcount").alias("itemcount"),
        F.size(sale_lines()).cast("int").alias("kept_lines"),
    )
    return counted.where(
        F.col("itemcount").isNull() | (F.col("itemcount") != F.col("kept_lines").cast("string"))
    )


def late_arrivals(routed: DataFrame, min_days: int = 1) -> DataFrame:
    """Valid deliveries published ``min_days`` or more UTC days after their business day."""
    dated = routed.where(F.col("reject_reason").isNull()).select(
        "message_id", "publish_time", header_field("businessdaydate").alias("businessdaydate")
    )
    with_day = dated.select("message_id", "publish_time", iso_date("businessdaydate").alias("business_day")).where(
        F.col("business_day").isNotNull()
    )
    late = with_day.select(
        "message_id",
        "business_day",
        "publish_time",
        F.datediff(utc_date("publish_time"), F.col("business_day")).cast("int").alias("days_late"),
    )
    return late.where(F.col("days_late") >= F.lit(min_days))


# ---------------------------------------------------------------- event history


def event_lines_flat(events: DataFrame) -> DataFrame:
    """One row per sale line; an event without lines gives one row of NULL line fields."""
    flat = events.select(
        "barcode", "retailstoreid", "businessdaydate", F.posexplode_outer("line_items").alias("line_index", "line")
    )
    return flat.select(
        "barcode",
        "retailstoreid",
        "businessdaydate",
        F.col("line_index").cast("int").alias("line_index"),
        "line.sequence_number",
        "line.item_type",
        "line.unit_list_price",
        "line.regular_sales_unit_price",
        "line.extended_discount_amount",
        "line.quantity",
    )


def _sales_measures() -> list[Column]:
    amount = money("tender_total")
    return [
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE).alias("tender_total"),
        F.count(F.when(amount.isNull(), 1)).alias("unreadable_totals"),
    ]


def store_day_sales(events: DataFrame) -> DataFrame:
    """Transactions, sale lines and readable tendered money per store and business day."""
    measures = _sales_measures()
    return events.groupBy("retailstoreid", "businessdaydate").agg(
        measures[0],
        F.sum(F.size("line_items")).cast("bigint").alias("sale_lines"),
        measures[1],
        measures[2],
    )


def tender_mix(events: DataFrame) -> DataFrame:
    """Transactions and readable tendered money per tender type, as exact text."""
    return events.groupBy("tender_type").agg(*_sales_measures())


# ---------------------------------------------------------------- loyalty


def loyalty_response_quality(responses: DataFrame, valid_barcodes: DataFrame) -> DataFrame:
    """Each barcode's chosen response graded full, partial or unusable, and whether a transaction carries it."""
    graded = parse_response(latest_loyalty_response(responses), "response")
    carried = valid_barcodes.where(F.col("barcode").isNotNull()).select("barcode").distinct()
    joined = graded.join(carried.withColumn("_carried", F.lit(True)), "barcode", "left")
    return joined.select(
        "barcode",
        "responses",
        F.col("fields_set").cast("int").alias("fields_set"),
        F.when(F.col("fields_set") == len(LOYALTY_FIELDS), "full")
        .when(F.col("fields_set") > 0, "partial")
        .otherwise("unusable")
        .alias("status"),
        F.coalesce("_carried", F.lit(False)).alias("matched"),
    )


def unmatched_transactions(transactions: DataFrame, responses: DataFrame) -> DataFrame:
    """Valid transactions whose barcode has no row at all in the responses; NULL barcodes included.

    The anti join runs on a lookup key: ``b:<barcode>``, or ``m:<message_id>``
    for a NULL barcode, which can match nothing and so is always listed
    without piling NULL keys into one partition.
    """
    answered = responses.where(F.col("barcode").isNotNull()).select(answer_key().alias("_lookup")).distinct()
    return (
        transactions.withColumn("_lookup", lookup_key())
        .join(answered, "_lookup", "left_anti")
        .select("message_id", "barcode", "retailstoreid", "businessdaydate")
    )


def _reported_tiers(responses: DataFrame, member: str = "party_id") -> DataFrame:
    """Every response row that names both a member, by this field, and its current tier."""
    parsed = with_parsed(responses, F.col("response"), "loyalty_doc").select(
        "barcode", "response_time", *loyalty_values("loyalty_doc")
    )
    return parsed.where(
        F.col(member).isNotNull()
        & (F.col(member) != "")
        & F.col("loyalty_member_current_tier").isNotNull()
        & (F.col("loyalty_member_current_tier") != "")
    )


def member_current_tier(responses: DataFrame) -> DataFrame:
    """Each party's most recently reported current tier, over every response row."""
    return (
        _reported_tiers(responses)
        .groupBy("party_id")
        .agg(
            F.max(F.struct("response_time", "loyalty_member_current_tier")).alias("_latest"),
            F.count_distinct("barcode").alias("barcodes"),
        )
        .select(
            "party_id",
            F.col("_latest.loyalty_member_current_tier").alias("current_tier"),
            F.col("_latest.response_time").alias("as_of"),
            "barcodes",
        )
    )


def member_tier_timeline(responses: DataFrame, member: str = "party_id") -> DataFrame:
    """Each party's periods in one tier, from the response that first reports it to the next period's start.

    Tiers are compared in lower case without outer spaces; of several at one
    moment the greatest counts.  Repeats within a day are dropped per party
    and day first, so the answers of a very busy party are never ordered in
    one task, only its days and changes are.  ``member`` is the field that
    tells parties apart.
    """
    tier = F.lower(F.trim("loyalty_member_current_tier"))
    moments = (
        _reported_tiers(responses, member)
        .select(member, "response_time", tier.alias("tier"))
        .where("tier <> ''")
        .groupBy(member, "response_time")
        .agg(F.max("tier").alias("tier"))
        .withColumn("day", utc_date("response_time"))
    )
    within_day = Window.partitionBy(member, "day").orderBy("response_time")
    per_party = Window.partitionBy(member).orderBy("response_time")
    changes = moments.withColumn("before", F.lag("tier").over(within_day)).where("before is null or before <> tier")
    periods = changes.withColumn("previous_tier", F.lag("tier").over(per_party)).where("previous_tier is null or previous_tier <> tier")
    return periods.select(
        member,
        "tier",
        F.col("response_time").alias("valid_from"),
        F.lead("response_time").over(per_party).alias("valid_to"),
        "previous_tier",
    )


def tier_movements(tiers: DataFrame) -> DataFrame:
    """Tier-history rows per (previous, current) tier pair, with distinct parties."""
    return tiers.groupBy(
        F.col("loyalty_member_previous_tier").alias("previous_tier"),
        F.col("loyalty_member_current_tier").alias("current_tier"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("party_id") != "", F.col("party_id"))).alias("parties"),
    )


# ---------------------------------------------------------------- operations


def rejects_by_store_day(routed: DataFrame) -> DataFrame:
    """Rejected share of deduplicated messages per store attribute and UTC publish day.

    ``store`` is the message's ``store`` attribute (NULL when absent), so
    messages too broken to name a store in their payload still count.
    top_reason is the most frequent rejection reason of the group (ties: the
    first name in binary order), NULL when nothing was rejected.  Messages are
    counted per reason first, so a busy store folds map-side.
    """
    per_reason = routed.groupBy(
        F.try_element_at(F.col("attributes"), F.lit("store")).alias("store"),
        utc_date("publish_time").alias("publish_day"),
        F.col("reject_reason"),
    ).agg(F.count(F.lit(1)).alias("n"))
    rejected = F.col("reject_reason").isNotNull()
    grouped = per_reason.groupBy("store", "publish_day").agg(
        F.sum("n").alias("messages"),
        F.coalesce(F.sum(F.when(rejected, F.col("n"))), F.lit(0)).alias("rejected"),
        F.min(F.when(rejected, F.struct((-F.col("n")).alias("rank"), F.col("reject_reason").alias("reason")))).alias(
            "_top"
        ),
    )
    return grouped.select(
        "store",
        "publish_day",
        F.col("messages").cast("bigint").alias("messages"),
        F.col("rejected").cast("bigint").alias("rejected"),
        (F.col("rejected") / F.col("messages")).cast("double").alias("reject_share"),
        F.col("_top.reason").alias("top_reason"),
    )


def operator_day_activity(events: DataFrame) -> DataFrame:
    """Transactions, sale lines and readable tendered money per operator name and business day."""
    measures = _sales_measures()
    return events.groupBy("operatorname", "businessdaydate").agg(
        measures[0],
        F.sum(F.size("line_items")).cast("bigint").alias("sale_lines"),
        measures[1],
        measures[2],
    )


def loyalty_lookup_latency(transactions: DataFrame, responses: DataFrame) -> DataFrame:
    """Per valid transaction, how long after publishing its barcode was first answered.

    first_response_time is the earliest response_time of any response row
    for the barcode (exact text); latency_seconds is that time minus
    publish_time, negative when the answer came first.  Both are NULL when
    the barcode has no response or is NULL.  Rows that cannot match are keyed
    by their own message_id, so they do not pile into the NULL-key partition.
    """
    first = (
        responses.where(F.col("barcode").isNotNull())
        .groupBy(answer_key().alias("_lookup"))
        .agg(F.min("response_time").alias("first_response_time"))
    )
    joined = transactions.select("message_id", "barcode", "publish_time", lookup_key().alias("_lookup")).join(
        first, "_lookup", "left"
    )
    return joined.select(
        "message_id",
        "barcode",
        "publish_time",
        "first_response_time",
        (
            (F.unix_micros("first_response_time") - F.unix_micros("publish_time")).cast("double") / F.lit(1_000_000.0)
        ).alias("latency_seconds"),
    )
