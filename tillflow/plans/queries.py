"""Ready-to-run queries over a folder of input tables.

Each function takes a session and a folder holding the Parquet tables
``pos_messages``, ``loyalty_responses``, ``order_files`` and
``stream_records`` (as ``<folder>/<name>.parquet``), runs one job or report
over the whole tables, and returns its result as a DataFrame.

Jobs that write tables (appends, batch and streaming jobs) write into a new
run folder under the session's shared checkpoint folder and return what they
read back from their tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.dedup import KEY, dedup_by_id, dedup_by_id_stream, dedup_key, dedup_within_event_time, first_per_key
from tillflow.operators.history import dead_letters as letter_rows
from tillflow.operators.history import event_history as event_rows
from tillflow.operators.loyalty import (
    LOYALTY_FIELDS,
    enrich_loyalty_constant,
    enrich_loyalty_keyed,
    latest_loyalty_response as latest_responses,
    prepare_responses,
)
from tillflow.operators import transactions as tx
from tillflow.plans import layouts, members, reports, sales, warehouse
from tillflow.plans.batch import Targets, route_and_dedup, run_batch_job, tier_rows
from tillflow.schemas import (
    DEAD_LETTERS,
    DOCUMENT_FILES,
    ENVELOPE,
    EVENT_HISTORY,
    LOYALTY_RESPONSES,
    TIER_HISTORY,
)
from tillflow.session import run_folder
from tillflow.sinks.tables import append_dead_letters as append_letters
from tillflow.sinks.tables import append_event_history as append_events
from tillflow.sinks.tables import append_tier_history as append_tiers
from tillflow.sinks.tables import open_table, read_table
from tillflow.sources.messages import message_stream as open_message_stream
from tillflow.sources.messages import read_message_table, to_envelope

# These queries stamp their rows with one fixed time, so that results can be compared.
NOW = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- inputs


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_envelope(read_message_table(spark, _table(data_dir, "pos_messages")))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LOYALTY_RESPONSES).parquet(_table(data_dir, "loyalty_responses"))


def file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_FILES).parquet(_table(data_dir, "order_files"))


def envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages without their payloads: all that dedup needs."""
    return messages(spark, data_dir).select("message_id", "publish_time", "attributes")


def judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated messages with their reject_reason; payloads are judged before the dedup shuffle."""
    keyed = messages(spark, data_dir).withColumn(KEY, dedup_key())
    return first_per_key(
        tx.route_messages(keyed).select(KEY, "message_id", "publish_time", "attributes", "reject_reason")
    )


def _of_survivors(spark: SparkSession, data_dir: str, extract: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``extract`` reads from each routed message that survives dedup.

    It reads every delivery where it is scanned, so that only extracted values
    are shuffled, never payloads.  Rows of exact repeats are equal and count once.
    """
    survivors = dedup_by_id(envelopes(spark, data_dir)).select("message_id")
    extracted = extract(tx.route_messages(messages(spark, data_dir)))
    return extracted.distinct().join(survivors, "message_id", "left_semi").select(*extracted.columns)


def _transactions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """message_id, publish_time, barcode and other extracted ``columns`` of deduplicated valid messages."""
    return tx.valid(route_and_dedup(messages(spark, data_dir), columns=["barcode", *columns]))


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- sources


# ---------------------------------------------------------------- dedup


def dedup_by_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_by_id(envelopes(spark, data_dir)).select("message_id", "publish_time", "id")


def dedup_event_time_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedup by id within a ten-minute event-time horizon on publish_time."""
    return dedup_within_event_time(envelopes(spark, data_dir)).select("message_id", "publish_time", "id")


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_ids(messages(spark, data_dir))


def redeliveries_beyond_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.redeliveries_beyond_horizon(messages(spark, data_dir))


# ---------------------------------------------------------------- parsing and routing


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return judged(spark, data_dir).select("message_id", "reject_reason")


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _of_survivors(spark, data_dir, tx.parse_transactions)


def extract_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    return _of_survivors(spark, data_dir, tx.extract_receipt)


def extract_receipt_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return _of_survivors(spark, data_dir, partial(tx.extract_receipt, index=0))


def extract_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _of_survivors(spark, data_dir, tx.extract_sale_lines)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reject_reason_counts(judged(spark, data_dir))


def receipt_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _of_survivors(spark, data_dir, reports.receipt_disagreement)


def sale_line_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return _of_survivors(spark, data_dir, reports.sale_line_drops)


def itemcount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _of_survivors(spark, data_dir, reports.itemcount_mismatch)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _of_survivors(spark, data_dir, reports.late_arrivals)


def barcode_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.barcode_collisions(_of_survivors(spark, data_dir, reports.carried_barcodes))


def document_layout_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return layouts.document_layout_inventory(dedup_by_id(messages(spark, data_dir)))


def voided_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.voided_sales_audit(_of_survivors(spark, data_dir, sales.booked_amounts))


def department_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.department_affinity(_of_survivors(spark, data_dir, sales.baskets))


# ---------------------------------------------------------------- loyalty


_ENRICHED_COLUMNS = ["message_id", "barcode", *LOYALTY_FIELDS, "loyalty_event_time"]


def enrich_loyalty_constant_query(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return enrich_loyalty_constant(_transactions(spark, data_dir), now).select(*_ENRICHED_COLUMNS)


def _keyed(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return enrich_loyalty_keyed(_transactions(spark, data_dir), prepare_responses(responses(spark, data_dir)), now)


def enrich_loyalty_keyed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir).select(*_ENRICHED_COLUMNS)


def latest_loyalty_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_responses(responses(spark, data_dir))


def loyalty_response_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loyalty_response_quality(responses(spark, data_dir), _transactions(spark, data_dir))


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unmatched_transactions(
        _transactions(spark, data_dir, "retailstoreid", "businessdaydate"), responses(spark, data_dir)
    )


def member_current_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.member_current_tier(responses(spark, data_dir))


def member_tier_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.member_tier_timeline(responses(spark, data_dir))


def _member_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = _transactions(spark, data_dir, "businessdaydate", "tender_total")
    return enrich_loyalty_keyed(purchases, prepare_responses(responses(spark, data_dir)), NOW)


def member_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.member_value_scores(_member_purchases(spark, data_dir))


def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.member_retention_cohorts(_member_purchases(spark, data_dir))


def tier_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    timeline = reports.member_tier_timeline(responses(spark, data_dir), "loyalty_acct_id")
    return members.tier_change_effect(timeline, _member_purchases(spark, data_dir), messages(spark, data_dir))


def tier_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_movements(tier_history_keyed(spark, data_dir))


# ---------------------------------------------------------------- output tables
#
# The three tables come from the job's own routed frame (routing before the
# dedup shuffle), so what these queries return is what the jobs write.


def _events_of(messages: DataFrame, now: dt.datetime = NOW) -> DataFrame:
    columns = [*tx.HEADER_PATHS, *tx.RECEIPT_PATHS, "line_items"]
    return event_rows(tx.valid(route_and_dedup(messages, columns=columns)), now)


def event_history(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return _events_of(messages(spark, data_dir), now)


def tier_history(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return tier_rows(_transactions(spark, data_dir), now)


def tier_history_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_rows(_transactions(spark, data_dir), NOW, prepare_responses(responses(spark, data_dir)))


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    letters = route_and_dedup(messages(spark, data_dir), columns=["attributes", "payload"])
    return letter_rows(tx.rejected(letters))


def event_lines_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.event_lines_flat(event_history(spark, data_dir))


def store_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_day_sales(event_history(spark, data_dir))


def tender_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tender_mix(event_history(spark, data_dir))


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dead_letter_triage(dead_letters(spark, data_dir))


def routing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the message table, of its deduplicated messages and of the three tables that a batch run writes."""
    table = read_message_table(spark, _table(data_dir, "pos_messages"))
    targets = Targets.under(run_folder(spark, "routing_balance"))
    run_batch_job(messages(spark, data_dir), targets, NOW)
    return reports.routing_balance(
        table,
        dedup_by_id(envelopes(spark, data_dir)),
        read_table(spark, targets.event_history, EVENT_HISTORY),
        read_table(spark, targets.tier_history, TIER_HISTORY),
        read_table(spark, targets.dead_letters, DEAD_LETTERS),
    )


def rejects_by_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rejects_by_store_day(judged(spark, data_dir))


def operator_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.operator_day_activity(event_history(spark, data_dir))


def loyalty_lookup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loyalty_lookup_latency(_transactions(spark, data_dir), responses(spark, data_dir))


# ---------------------------------------------------------------- appends


def append_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{run_folder(spark, 'append_event_history')}/event_history"
    append_events(event_history(spark, data_dir), target)
    return read_table(spark, target, EVENT_HISTORY)


def append_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{run_folder(spark, 'append_tier_history')}/tier_history"
    append_tiers(tier_history(spark, data_dir), target)
    return read_table(spark, target, TIER_HISTORY)


def append_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{run_folder(spark, 'append_dead_letters')}/dead_letters"
    append_letters(dead_letters(spark, data_dir), target)
    return read_table(spark, target, DEAD_LETTERS)


# ---------------------------------------------------------------- batch jobs


def loyalty_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = Targets.under(run_folder(spark, "loyalty_batch_job"))
    run_batch_job(messages(spark, data_dir), targets, NOW)
    return read_table(spark, targets.event_history, EVENT_HISTORY)


def keyed_loyalty_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = Targets.under(run_folder(spark, "keyed_loyalty_batch_job"))
    run_batch_job(messages(spark, data_dir), targets, NOW, prepare_responses(responses(spark, data_dir)))
    return read_table(spark, targets.tier_history, TIER_HISTORY)


# ---------------------------------------------------------------- upkeep


def _new_database(spark: SparkSession, name: str) -> str:
    """A new catalog database whose tables lie in a run folder."""
    folder = run_folder(spark, name)
    database = f"tillflow_{folder.rsplit('-', 1)[1]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    return database


def sales_warehouse_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fact and dimension tables of the sale lines, in a database of their own; the facts read back."""
    database = _new_database(spark, "sales_warehouse_build_job")
    warehouse.build_sales_warehouse(event_history(spark, data_dir), database)
    return spark.table(f"{database}.{warehouse.FACTS}")


# ---------------------------------------------------------------- streaming jobs
