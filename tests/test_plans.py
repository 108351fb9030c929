"""Physical plans: one parse per payload, no Python in the plan, pruned scans, no extra shuffles."""

from __future__ import annotations

import tempfile

import pytest

from tillflow.plans import queries as q

BATCH_QUERIES = [
    "route_messages",
    "parse_transactions",
    "extract_receipt",
    "extract_sale_lines",
    "event_history",
    "dead_letters",
    "tier_history",
    "tier_history_keyed",
    "reject_reason_counts",
    "store_day_sales",
    "latest_loyalty_response",
    "member_current_tier",
    "unmatched_transactions",
    "barcode_collisions",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return str(data_root / "odd")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plans(spark, odd_dir, name):
    fn = getattr(q, f"{name}_query", None) or getattr(q, name)
    text = plan_text(fn(spark, odd_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


@pytest.mark.parametrize("name", ["event_history", "dead_letters", "extract_sale_lines", "route_messages"])
def test_payload_parsed_once(spark, odd_dir, name):
    fn = getattr(q, name)
    assert plan_text(fn(spark, odd_dir)).count("parseJson") == 1


def test_only_the_dedup_shuffles(spark, odd_dir):
    text = plan_text(q.event_history(spark, odd_dir))
    assert text.count("Exchange hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark, odd_dir):
    text = plan_text(q.event_history(spark, odd_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ordering_key" not in scan


def test_constant_response_is_folded(spark, odd_dir):
    text = plan_text(q.tier_history(spark, odd_dir))
    assert text.count("parseJson") == 1


@pytest.mark.parametrize("keyed", [False, True])
def test_job_frame_parses_each_payload_once(spark, odd_dir, keyed):
    from tillflow.operators.dedup import dedup_by_id
    from tillflow.operators.loyalty import prepare_responses
    from tillflow.plans.batch import process_messages

    prepared = prepare_responses(q.responses(spark, odd_dir)) if keyed else None
    outputs = process_messages(dedup_by_id(q.messages(spark, odd_dir)), prepared_responses=prepared, cache=False)
    assert plan_text(outputs.cached).count("parseJson") == 1
    text = plan_text(outputs.tiers)
    assert text.count("parseJson") == (2 if keyed else 1)  # the payload, plus the responses when keyed


@pytest.mark.parametrize("name", ["dedup_by_id_query", "dedup_event_time_horizon"])
def test_dedup_does_not_read_payloads(spark, odd_dir, name):
    assert "payload" not in plan_text(getattr(q, name)(spark, odd_dir))


@pytest.mark.parametrize(
    "name",
    ["route_messages", "parse_transactions", "extract_receipt", "extract_receipt_first", "extract_sale_lines"]
    + ["reject_reason_counts", "rejects_by_store_day", "receipt_disagreement", "sale_line_drops", "itemcount_mismatch"]
    + ["late_arrivals", "barcode_collisions", "tier_history", "tier_history_keyed", "unmatched_transactions", "event_history"],
)
def test_payloads_are_not_shuffled(spark, odd_dir, name):
    """What a shuffle moves is what stands below it; payloads end at the parse."""
    text = plan_text(getattr(q, name)(spark, odd_dir))
    aggregates = [line for line in text.splitlines() if "Aggregate(" in line or "Exchange" in line or "Join" in line]
    assert aggregates and not any("payload#" in line for line in aggregates)


@pytest.mark.parametrize(
    "name, partial",
    [
        ("dedup_by_id", "partial_min_by"),
        ("latest_loyalty_response", "partial_max"),
        ("store_day_sales", "partial_sum"),
        ("member_current_tier", "partial_max"),
        ("redeliveries_beyond_horizon", "partial_min"),
        ("dedup_event_time_horizon", "partial_min_by"),
    ],
)
def test_hot_keys_fold_before_the_shuffle(spark, odd_dir, name, partial):
    """Grouping keys that may hold a large share of rows are pre-aggregated in each map task."""
    fn = getattr(q, f"{name}_query", None) or getattr(q, name)
    text = plan_text(fn(spark, odd_dir))
    below_exchange = text.split("Exchange hashpartitioning", 1)[1]
    assert partial in below_exchange


def test_hot_id_collapses_in_map_tasks(spark):
    """A third of all deliveries share one id: exactly one survives, the earliest."""
    import documents as docs

    from tillflow.operators.dedup import dedup_by_id

    rows = [docs.message(f"h{i:04d}", b"{}", {"id": "hot"}, seconds=i) for i in range(300)]
    rows += [docs.message(f"c{i:04d}", b"{}", {"id": f"k{i}"}, seconds=i) for i in range(600)]
    frame = spark.createDataFrame(rows, docs.ENVELOPE_DDL).repartition(6)
    survivors = dedup_by_id(frame)
    got = {r["id"]: r["message_id"] for r in survivors.collect()}
    assert got["hot"] == "h0000" and len(got) == 601


def test_job_routes_before_the_dedup_shuffle(spark, odd_dir):
    from tillflow.plans.batch import route_and_dedup

    text = plan_text(route_and_dedup(q.messages(spark, odd_dir)))
    assert text.count("Exchange hashpartitioning") == 1
    assert text.count("parseJson") == 1
    assert "parseJson" in text.split("Exchange hashpartitioning", 1)[1]


def test_stream_lookup_shuffles_only_the_batch_side(spark, odd_dir):
    from tillflow.operators.loyalty import enrich_loyalty_keyed, response_snapshot
    from tillflow.plans.batch import routed_rows

    snapshot = response_snapshot(q.responses(spark, odd_dir), tempfile.mkdtemp(prefix="snapshot-"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(enrich_loyalty_keyed(routed_rows(q.messages(spark, odd_dir)), snapshot))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in text
    assert text.count("Exchange hashpartitioning") == 1
