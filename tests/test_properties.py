"""Property tests: random documents and bytes, Spark against the plain-Python model."""

from __future__ import annotations

import copy
import json

import documents as docs
import model
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillflow.operators import transactions as tx
from tillflow.operators.dedup import dedup_by_id
from tillflow.operators.history import event_history, transaction_rows

SETTINGS = settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

# Values a till could send in place of any field, including wrong shapes.
scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-10**6, 10**6),
    st.text(max_size=6),
    st.sampled_from(["", " 1", "1.50", "Zoë", "opé"]),
)
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=2) | st.dictionaries(st.text(max_size=3), inner, max_size=2), max_leaves=4)


def paths(doc, prefix=()):
    """Every path to a value inside the document."""
    out = []
    if isinstance(doc, dict):
        for key, value in doc.items():
            out.append(prefix + (key,))
            out.extend(paths(value, prefix + (key,)))
    elif isinstance(doc, list):
        for i, value in enumerate(doc):
            out.append(prefix + (i,))
            out.extend(paths(value, prefix + (i,)))
    return out


@st.composite
def mutated_documents(draw):
    """The made-up base document with up to three keys removed or replaced by random values."""
    doc = copy.deepcopy(docs.document())
    for _ in range(draw(st.integers(0, 3))):
        candidates = paths(doc)
        if not candidates:
            break
        path = draw(st.sampled_from(candidates))
        parent = doc
        for key in path[:-1]:
            parent = parent[key]
        if draw(st.booleans()):
            if isinstance(parent, dict):
                del parent[path[-1]]
            else:
                parent.pop(path[-1])
        else:
            parent[path[-1]] = draw(values)
    return doc


def _spark_events(spark, payloads):
    rows = [docs.message(f"m{i:03d}", p) for i, p in enumerate(payloads)]
    frame = spark.createDataFrame(rows, docs.ENVELOPE_DDL)
    routed = tx.route_messages(frame)
    reasons = {r["message_id"]: r["reject_reason"] for r in routed.select("message_id", "reject_reason").collect()}
    events = transaction_rows(tx.valid(routed))
    got = {r["message_id"]: r.asDict(recursive=True) for r in events.collect()}
    return reasons, got


def _model(payloads):
    out = {}
    for i, payload in enumerate(payloads):
        raw = payload if isinstance(payload, (bytes, type(None))) else json.dumps(payload).encode()
        out[f"m{i:03d}"] = model.route(dict(message_id=f"m{i:03d}", attributes=None, payload=raw))
    return out


@SETTINGS
@given(st.lists(mutated_documents(), min_size=1, max_size=8))
def test_random_documents_match_model(spark, documents):
    reasons, events = _spark_events(spark, documents)
    expected = _model(documents)
    assert reasons == {k: m["reason"] for k, m in expected.items()}
    for key, m in expected.items():
        if m["reason"] is None:
            row = events[key]
            assert {k: row[k] for k in model.HEADER} == model.header(m)
            assert {k: row[k] for k in model.PAYMENT} == model.payment(m)
            assert row["line_items"] == model.lines(m)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.binary(max_size=40)), min_size=1, max_size=10))
def test_no_byte_string_fails_the_job(spark, payloads):
    reasons, _ = _spark_events(spark, payloads)
    assert len(reasons) == len(payloads)
    expected = _model(payloads)
    assert reasons == {k: m["reason"] for k, m in expected.items()}


@SETTINGS
@given(
    st.dictionaries(
        st.sampled_from(["a", "b", "c", "d", "e", "f"]),
        st.tuples(st.sampled_from([None, "", "x", " x", "y"]), st.integers(0, 5), st.integers(1, 2)),
        min_size=1,
    )
)
def test_dedup_matches_model(spark, deliveries):
    # Each message id is one delivery, sometimes read twice as an exact copy.
    rows = []
    for mid, (uid, sec, copies) in deliveries.items():
        rows += [docs.message(mid, b"{}", None if uid is None else {"id": uid}, seconds=sec)] * copies
    frame = spark.createDataFrame(rows, docs.ENVELOPE_DDL)
    got = sorted((r["message_id"], r["publish_time"], r["id"]) for r in dedup_by_id(frame).collect())
    envelope = [dict(message_id=r[0], publish_time=r[1], attributes=r[2], payload=r[3]) for r in rows]
    want = sorted((m["message_id"], m["publish_time"], m["id"]) for m in model.dedup(envelope))
    assert got == want


def test_event_rows_plus_dead_letters_equal_deduplicated(spark):
    payloads = [docs.document(), b"", None, "{}", docs.changed(lambda d: docs.request(d).pop("TAXTOTAL"))]
    rows = [docs.message(f"m{i}", p, {"id": str(i % 3)}) for i, p in enumerate(payloads)]
    deduped = dedup_by_id(spark.createDataFrame(rows, docs.ENVELOPE_DDL))
    routed = tx.route_messages(deduped)
    events = event_history(transaction_rows(tx.valid(routed)))
    assert events.count() + tx.rejected(routed).count() == deduped.count() == 3


loyalty_values = st.one_of(st.none(), st.integers(0, 10**8), st.sampled_from(["", "Gold", " gold ", "Platinum", "Zoë"]))


@st.composite
def responses(draw):
    fields = {}
    for name in model.LOYALTY:
        if draw(st.integers(0, 5)) > 0:
            fields[name] = draw(loyalty_values)
    shape = draw(st.sampled_from(["ok", "ok", "ok", "not_object", "no_loyalty", "broken", "null"]))
    if shape == "ok":
        return json.dumps({"Loyalty": fields, "extra": 1})
    if shape == "not_object":
        return json.dumps({"Loyalty": [fields]})
    if shape == "no_loyalty":
        return json.dumps({"error": {"code": 3}})
    if shape == "broken":
        return json.dumps({"Loyalty": fields})[:-1]
    return None


@SETTINGS
@given(st.lists(responses(), min_size=1, max_size=6))
def test_keyed_loyalty_matches_model(spark, answers):
    import datetime as dt

    from tillflow.operators.loyalty import LOYALTY_FIELDS, enrich_loyalty_keyed, prepare_responses

    payloads = [docs.changed(lambda d, i=i: docs.request(d).__setitem__("BARCODE", f"B{i}")) for i in range(len(answers))]
    rows = [docs.message(f"m{i:03d}", p) for i, p in enumerate(payloads)]
    valid = transaction_rows(tx.valid(tx.route_messages(spark.createDataFrame(rows, docs.ENVELOPE_DDL))))
    table = spark.createDataFrame(
        [(f"B{i}", dt.datetime(2026, 3, 2), a) for i, a in enumerate(answers)],
        "barcode string, response_time timestamp, response string",
    )
    now = dt.datetime(2026, 4, 1)
    got = {r["barcode"]: r for r in enrich_loyalty_keyed(valid, prepare_responses(table), now).collect()}
    for i, answer in enumerate(answers):
        values, count = model.loyalty_fields(answer)
        row = got[f"B{i}"]
        assert [row[f] for f in LOYALTY_FIELDS] == [values[f] for f in model.LOYALTY]
        assert row["loyalty_event_time"] == (now if count == 7 else None)


header_keys = st.sampled_from(["id", "store", "trace", "content-type"])
header_values = st.one_of(st.none(), st.binary(max_size=6), st.sampled_from([b"x", b"\xff", "Zoë".encode()]))


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["x", "y"]), st.sampled_from([0, 1, 599, 600, 601, 1199, 1200, 1201, 1800, 2400, 3000])),
        min_size=1,
        max_size=10,
        unique_by=lambda t: t,
    )
)
def test_event_time_horizon_matches_gap_rule(spark, deliveries):
    """Times around bucket edges: a delivery passes when the previous one of its id is over 600 s older."""
    from tillflow.operators.dedup import dedup_within_event_time

    rows = [docs.message(f"{uid}{sec:05d}", b"{}", {"id": uid}, seconds=sec) for uid, sec in deliveries]
    got = sorted(r["message_id"] for r in dedup_within_event_time(spark.createDataFrame(rows, docs.ENVELOPE_DDL)).collect())
    want = []
    for uid in {u for u, _ in deliveries}:
        previous = None
        for sec in sorted(s for u, s in deliveries if u == uid):
            if previous is None or sec - previous > 600:
                want.append(f"{uid}{sec:05d}")
            previous = sec
    assert got == sorted(want)


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["x", "y"]), st.sampled_from([0, 1, 599, 600, 601, 1199, 1200, 1201, 1800, 2400, 3000])),
        min_size=1,
        max_size=10,
        unique_by=lambda t: t,
    )
)
def test_redeliveries_match_gap_rule(spark, deliveries):
    """Times around bucket edges: largest gap and gaps over 600 s per id, against a sort of all deliveries."""
    from tillflow.plans.reports import redeliveries_beyond_horizon

    rows = [docs.message(f"{uid}{sec:05d}", b"{}", {"id": uid}, seconds=sec) for uid, sec in deliveries]
    got = {r["id"]: (r["deliveries"], r["max_gap_seconds"], r["beyond"]) for r in redeliveries_beyond_horizon(spark.createDataFrame(rows, docs.ENVELOPE_DDL)).collect()}
    want = {}
    for uid in {u for u, _ in deliveries}:
        times = sorted(s for u, s in deliveries if u == uid)
        gaps = [b - a for a, b in zip(times, times[1:])]
        if gaps and max(gaps) > 600:
            want[uid] = (len(times), float(max(gaps)), sum(g > 600 for g in gaps))
    assert got == want


@SETTINGS
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.from_regex(r"-?[0-9]{1,6}(\.[0-9]{0,3})?", fullmatch=True),
            st.sampled_from(["", " 1.00", "1.00 ", "+1", "1e3", "1,5", "12.\n", "١٢", "-0", "0.5"]),
        ),
        min_size=1,
        max_size=12,
    )
)
def test_money_matches_model(spark, amounts):
    from tillflow.functions.text import money

    frame = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "i int, amount string")
    got = {r["i"]: r["m"] for r in frame.select("i", money("amount").alias("m")).collect()}
    assert got == {i: model.money(a) for i, a in enumerate(amounts)}
