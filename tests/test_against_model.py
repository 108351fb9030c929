"""Every query over real tables against the plain-Python model of its rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import model
import pytest

from tillflow.plans import queries as q

SETS = ["sf0.01", "odd"]
LINE_FIELDS = [
    "sequence_number",
    "item_type",
    "unit_list_price",
    "regular_sales_unit_price",
    "extended_discount_amount",
    "quantity",
]


@pytest.fixture(scope="module", params=SETS)
def tables(request, data_root):
    folder = data_root / request.param
    messages = model.rows(str(folder / "pos_messages.parquet"))
    responses = model.rows(str(folder / "loyalty_responses.parquet"))
    routed = model.routed(messages)
    return {
        "dir": str(folder),
        "messages": messages,
        "responses": responses,
        "routed": routed,
        "valid": [m for m in routed if m["reason"] is None],
        "files": model.rows(str(folder / "order_files.parquet")),
        "records": model.rows(str(folder / "stream_records.parquet")),
    }


def _norm(value):
    if isinstance(value, dt.datetime):
        return model.naive_utc(value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def bag(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_bag(df):
    columns = df.columns
    return bag([r.asDict(recursive=True) for r in df.collect()], columns), columns


def check(df, expected_rows):
    got, columns = spark_bag(df)
    want = bag(expected_rows, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"


def test_dedup_by_id(spark, tables):
    want = [dict(message_id=m["message_id"], publish_time=m["publish_time"], id=m["id"]) for m in model.dedup(model.envelope(tables["messages"]))]
    check(q.dedup_by_id_query(spark, tables["dir"]), want)


def test_route_messages(spark, tables):
    check(q.route_messages(spark, tables["dir"]), [dict(message_id=m["message_id"], reject_reason=m["reason"]) for m in tables["routed"]])


def test_parse_transactions(spark, tables):
    want = [
        dict(message_id=m["message_id"], **model.header(m))
        for m in tables["routed"]
        if m["reason"] not in ("malformed_json", "missing_transaction")
    ]
    check(q.parse_transactions(spark, tables["dir"]), want)


def test_extract_receipt(spark, tables):
    want = [
        dict(message_id=m["message_id"], **model.payment(m))
        for m in tables["routed"]
        if m["reason"] in (None, "missing_field", "bad_line_items")
    ]
    check(q.extract_receipt(spark, tables["dir"]), want)


def test_extract_receipt_first(spark, tables):
    want = [
        dict(message_id=m["message_id"], **model.payment(m, 0))
        for m in tables["routed"]
        if m["reason"] not in ("malformed_json", "missing_transaction")
        and isinstance(model.get(m["doc"], *model.RECEIPT, 0, "receipt", "request"), dict)
    ]
    check(q.extract_receipt_first(spark, tables["dir"]), want)


def test_extract_sale_lines(spark, tables):
    want = [
        dict(message_id=m["message_id"], line_index=i, **line)
        for m in tables["valid"]
        for i, line in enumerate(model.lines(m))
    ]
    check(q.extract_sale_lines(spark, tables["dir"]), want)


def test_event_history(spark, tables):
    check(q.event_history(spark, tables["dir"]), [model.event_row(m) for m in tables["valid"]])


def test_dead_letters(spark, tables):
    check(q.dead_letters(spark, tables["dir"]), [model.dead_letter_row(m) for m in tables["routed"] if m["reason"]])


def test_enrich_constant_and_tier_history(spark, tables):
    want = [model.enrich(m) for m in tables["valid"]]
    check(q.enrich_loyalty_constant_query(spark, tables["dir"]), want)
    check(q.tier_history(spark, tables["dir"]), want)


def test_enrich_keyed_and_tier_history_keyed(spark, tables):
    chosen = model.latest(tables["responses"])
    want = [model.enrich(m, chosen, keyed=True) for m in tables["valid"]]
    check(q.enrich_loyalty_keyed_query(spark, tables["dir"]), want)
    check(q.tier_history_keyed(spark, tables["dir"]), want)


def test_latest_loyalty_response(spark, tables):
    check(q.latest_loyalty_response(spark, tables["dir"]), list(model.latest(tables["responses"]).values()))


def test_reject_reason_counts(spark, tables):
    counts = Counter(m["reason"] or "valid" for m in tables["routed"])
    check(q.reject_reason_counts(spark, tables["dir"]), [dict(reject_reason=k, messages=v) for k, v in counts.items()])


def test_dead_letter_triage(spark, tables):
    groups = defaultdict(list)
    for m in tables["routed"]:
        if m["reason"]:
            groups[m["reason"]].append(m["payload"])
    want = [dict(reject_reason=k, letters=len(v), distinct_payloads=len(set(v))) for k, v in groups.items()]
    check(q.dead_letter_triage(spark, tables["dir"]), want)


def test_routing_balance(spark, tables):
    deduped = len(tables["routed"])
    valid = len(tables["valid"])
    want = [
        dict(
            rows_in=len(tables["messages"]),
            deliveries=len({m["message_id"] for m in tables["messages"]}),
            deduplicated=deduped,
            event_rows=valid,
            tier_rows=valid,
            dead_letter_rows=deduped - valid,
        )
    ]
    check(q.routing_balance(spark, tables["dir"]), want)


def _deliveries(tables):
    by_id = defaultdict(dict)
    for m in model.envelope(tables["messages"]):
        uid = model.usable_id(m)
        if uid is not None:
            by_id[uid][m["message_id"]] = m["publish_time"]
    return by_id


def test_duplicate_ids(spark, tables):
    want = [
        dict(id=k, deliveries=len(v), first_publish=min(v.values()), last_publish=max(v.values()))
        for k, v in _deliveries(tables).items()
        if len(v) >= 2
    ]
    check(q.duplicate_ids(spark, tables["dir"]), want)


def test_redeliveries_beyond_horizon(spark, tables):
    want = []
    for k, v in _deliveries(tables).items():
        times = sorted(v.values())
        gaps = [(b - a) / dt.timedelta(seconds=1) for a, b in zip(times, times[1:])]
        if gaps and max(gaps) > 600:
            want.append(dict(id=k, deliveries=len(times), max_gap_seconds=max(gaps), beyond=sum(g > 600 for g in gaps)))
    check(q.redeliveries_beyond_horizon(spark, tables["dir"]), want)


def test_event_lines_flat(spark, tables):
    want = []
    for m in tables["valid"]:
        row = model.event_row(m)
        base = dict(barcode=row["barcode"], retailstoreid=row["retailstoreid"], businessdaydate=row["businessdaydate"])
        if not row["line_items"]:
            want.append(dict(base, line_index=None, **dict.fromkeys(LINE_FIELDS)))
        for i, line in enumerate(row["line_items"]):
            want.append(dict(base, line_index=i, **line))
    check(q.event_lines_flat(spark, tables["dir"]), want)


def _sales(rows_, key):
    groups = defaultdict(list)
    for r in rows_:
        groups[key(r)].append(r)
    return groups


def test_store_day_sales(spark, tables):
    events = [model.event_row(m) for m in tables["valid"]]
    want = []
    for (store, day), group in _sales(events, lambda r: (r["retailstoreid"], r["businessdaydate"])).items():
        amounts = [model.money(r["tender_total"]) for r in group]
        want.append(
            dict(
                retailstoreid=store,
                businessdaydate=day,
                transactions=len(group),
                sale_lines=sum(len(r["line_items"]) for r in group),
                tender_total=sum((a for a in amounts if a is not None), model.Decimal("0.00")),
                unreadable_totals=sum(a is None for a in amounts),
            )
        )
    check(q.store_day_sales(spark, tables["dir"]), want)


def test_tender_mix(spark, tables):
    events = [model.event_row(m) for m in tables["valid"]]
    want = []
    for tender, group in _sales(events, lambda r: r["tender_type"]).items():
        amounts = [model.money(r["tender_total"]) for r in group]
        want.append(
            dict(
                tender_type=tender,
                transactions=len(group),
                tender_total=sum((a for a in amounts if a is not None), model.Decimal("0.00")),
                unreadable_totals=sum(a is None for a in amounts),
            )
        )
    check(q.tender_mix(spark, tables["dir"]), want)


def test_sale_line_drops_and_itemcount(spark, tables):
    drops, mismatches = [], []
    for m in tables["valid"]:
        items = model.get(m["doc"], "Transaction", "RetailTransaction", "LineItem")
        kept = len(model.lines(m))
        sales = sum("Sale" in x for x in items)
        if sales > kept:
            drops.append(dict(message_id=m["message_id"], line_elements=len(items), sale_elements=sales, kept_lines=kept))
        count = model.header(m)["itemcount"]
        if count is None or count != str(kept):
            mismatches.append(dict(message_id=m["message_id"], itemcount=count, kept_lines=kept))
    check(q.sale_line_drops(spark, tables["dir"]), drops)
    check(q.itemcount_mismatch(spark, tables["dir"]), mismatches)


def test_late_arrivals(spark, tables):
    want = []
    for m in tables["valid"]:
        day = model.header(m)["businessdaydate"]
        if day is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
            continue
        try:
            business_day = dt.date.fromisoformat(day)
        except ValueError:
            continue
        late = (m["publish_time"].date() - business_day).days
        if late >= 1:
            want.append(dict(message_id=m["message_id"], business_day=business_day, publish_time=m["publish_time"], days_late=late))
    check(q.late_arrivals(spark, tables["dir"]), want)


def test_receipt_disagreement(spark, tables):
    want = []
    for m in tables["routed"]:
        if m["reason"] not in (None, "missing_field", "bad_line_items"):
            continue
        if not isinstance(model.get(m["doc"], *model.RECEIPT, 0, "receipt", "request"), dict):
            continue
        first, second = model.payment(m, 0), model.payment(m, 1)
        for name in model.PAYMENT:
            if first[name] != second[name]:
                want.append(dict(message_id=m["message_id"], field=name, first_value=first[name], second_value=second[name]))
    check(q.receipt_disagreement(spark, tables["dir"]), want)


def test_barcode_collisions(spark, tables):
    groups = defaultdict(list)
    for m in tables["valid"]:
        bc = model.payment(m)["barcode"]
        if bc is not None:
            groups[bc].append(m)
    want = [
        dict(
            barcode=bc,
            deliveries=len(g),
            distinct_payloads=len({m["payload"] for m in g}),
            stores=len({model.header(m)["retailstoreid"] for m in g} - {None}),
        )
        for bc, g in groups.items()
        if len(g) >= 2
    ]
    check(q.barcode_collisions(spark, tables["dir"]), want)


def test_unmatched_transactions(spark, tables):
    answered = {r["barcode"] for r in tables["responses"]}
    want = []
    for m in tables["valid"]:
        bc = model.payment(m)["barcode"]
        if bc is None or bc not in answered:
            h = model.header(m)
            want.append(dict(message_id=m["message_id"], barcode=bc, retailstoreid=h["retailstoreid"], businessdaydate=h["businessdaydate"]))
    check(q.unmatched_transactions(spark, tables["dir"]), want)


def test_loyalty_response_quality(spark, tables):
    carried = {model.payment(m)["barcode"] for m in tables["valid"]} - {None}
    want = []
    for bc, row in model.latest(tables["responses"]).items():
        _, count = model.loyalty_fields(row["response"])
        status = "full" if count == 7 else "partial" if count else "unusable"
        want.append(dict(barcode=bc, responses=row["responses"], fields_set=count, status=status, matched=bc in carried))
    check(q.loyalty_response_quality(spark, tables["dir"]), want)


def test_member_current_tier(spark, tables):
    parties = defaultdict(list)
    for r in tables["responses"]:
        values, _ = model.loyalty_fields(r["response"])
        party, tier = values["party_id"], values["loyalty_member_current_tier"]
        if party and tier:
            parties[party].append((model.naive_utc(r["response_time"]), tier, r["barcode"]))
    want = []
    for party, rows_ in parties.items():
        time, tier, _ = max(rows_, key=lambda x: (x[0], x[1]))
        want.append(dict(party_id=party, current_tier=tier, as_of=time, barcodes=len({x[2] for x in rows_})))
    check(q.member_current_tier(spark, tables["dir"]), want)


def test_tier_movements(spark, tables):
    chosen = model.latest(tables["responses"])
    groups = defaultdict(list)
    for m in tables["valid"]:
        row = model.enrich(m, chosen, keyed=True)
        groups[(row["loyalty_member_previous_tier"], row["loyalty_member_current_tier"])].append(row["party_id"])
    want = [
        dict(previous_tier=p, current_tier=c, rows=len(v), parties=len({x for x in v if x}))
        for (p, c), v in groups.items()
    ]
    check(q.tier_movements(spark, tables["dir"]), want)


def _file_messages(tables):
    return [
        dict(message_id=f["path"], publish_time=model.naive_utc(f["modification_time"]), attributes=None, payload=bytes(f["content"]))
        for f in tables["files"]
        if f["path"].endswith(".json") and f["length"] > 0
    ]


def test_batch_jobs(spark, tables):
    events = [model.event_row(m) for m in tables["valid"]]
    check(q.loyalty_batch_job(spark, tables["dir"]), events)
    check(q.append_event_history(spark, tables["dir"]), events)
    check(q.append_tier_history(spark, tables["dir"]), [model.enrich(m) for m in tables["valid"]])
    check(q.append_dead_letters(spark, tables["dir"]), [model.dead_letter_row(m) for m in tables["routed"] if m["reason"]])
    chosen = model.latest(tables["responses"])
    keyed = [model.enrich(m, chosen, keyed=True) for m in tables["valid"]]
    check(q.keyed_loyalty_batch_job(spark, tables["dir"]), keyed)


def _without_time(rows_, column):
    return [{k: v for k, v in r.items() if k != column} for r in rows_]


def test_dedup_event_time_horizon(spark, tables):
    by_id = defaultdict(dict)
    want = {}
    for m in model.envelope(tables["messages"]):
        uid = model.usable_id(m)
        if uid is None:
            want[m["message_id"]] = dict(message_id=m["message_id"], publish_time=m["publish_time"], id=None)
        else:
            by_id[uid][m["message_id"]] = m["publish_time"]
    for uid, deliveries in by_id.items():
        previous = None
        for message_id, time in sorted(deliveries.items(), key=lambda kv: (kv[1], kv[0])):
            if previous is None or (time - previous) > dt.timedelta(minutes=10):
                want[message_id] = dict(message_id=message_id, publish_time=time, id=uid)
            previous = time
    check(q.dedup_event_time_horizon(spark, tables["dir"]), list(want.values()))


def _record_messages(tables):
    records = {}
    for r in tables["records"]:
        attrs = {}
        for h in r["headers"] or []:
            attrs[h["key"]] = None if h["value"] is None else bytes(h["value"]).decode("utf-8", errors="replace")
        mid = f"{r['topic']}:{r['partition']}:{r['offset']}"
        records[mid] = dict(
            message_id=mid,
            publish_time=model.naive_utc(r["timestamp"]),
            attributes=attrs,
            payload=None if r["value"] is None else bytes(r["value"]),
        )
    return list(records.values())


def test_rejects_by_store_day(spark, tables):
    groups = defaultdict(list)
    for m in tables["routed"]:
        store = (m["attributes"] or {}).get("store")
        groups[(store, m["publish_time"].date())].append(m["reason"])
    want = []
    for (store, day), reasons in groups.items():
        rejected = [r for r in reasons if r]
        counts = Counter(rejected)
        top = min(counts, key=lambda r: (-counts[r], r)) if counts else None
        want.append(
            dict(
                store=store,
                publish_day=day,
                messages=len(reasons),
                rejected=len(rejected),
                reject_share=len(rejected) / len(reasons),
                top_reason=top,
            )
        )
    check(q.rejects_by_store_day(spark, tables["dir"]), want)


def test_operator_day_activity(spark, tables):
    events = [model.event_row(m) for m in tables["valid"]]
    want = []
    for (name, day), group in _sales(events, lambda r: (r["operatorname"], r["businessdaydate"])).items():
        amounts = [model.money(r["tender_total"]) for r in group]
        want.append(
            dict(
                operatorname=name,
                businessdaydate=day,
                transactions=len(group),
                sale_lines=sum(len(r["line_items"]) for r in group),
                tender_total=sum((a for a in amounts if a is not None), model.Decimal("0.00")),
                unreadable_totals=sum(a is None for a in amounts),
            )
        )
    check(q.operator_day_activity(spark, tables["dir"]), want)


def test_loyalty_lookup_latency(spark, tables):
    first = {}
    for r in tables["responses"]:
        t = model.naive_utc(r["response_time"])
        if r["barcode"] is not None and (r["barcode"] not in first or t < first[r["barcode"]]):
            first[r["barcode"]] = t
    want = []
    for m in tables["valid"]:
        bc = model.payment(m)["barcode"]
        t = first.get(bc) if bc is not None else None
        latency = None if t is None else (t - m["publish_time"]) / dt.timedelta(seconds=1)
        want.append(dict(message_id=m["message_id"], barcode=bc, publish_time=m["publish_time"], first_response_time=t, latency_seconds=latency))
    check(q.loyalty_lookup_latency(spark, tables["dir"]), want)


def test_member_tier_timeline(spark, tables):
    moments = defaultdict(dict)
    for r in tables["responses"]:
        values, _ = model.loyalty_fields(r["response"])
        party, tier = values["party_id"], (values["loyalty_member_current_tier"] or "").strip(" ").lower()
        if party and tier:
            at = model.naive_utc(r["response_time"])
            moments[party][at] = max(tier, moments[party].get(at, ""))
    want = []
    for party, tiers in moments.items():
        periods = []
        for at, tier in sorted(tiers.items()):
            if not periods or periods[-1]["tier"] != tier:
                before = periods[-1]["tier"] if periods else None
                periods.append(dict(party_id=party, tier=tier, valid_from=at, valid_to=None, previous_tier=before))
        for period, following in zip(periods, periods[1:]):
            period["valid_to"] = following["valid_from"]
        want += periods
    check(q.member_tier_timeline(spark, tables["dir"]), want)


def test_tier_change_effect(spark, tables):
    week = dt.timedelta(days=7)
    moments = defaultdict(dict)
    for r in tables["responses"]:
        values, _ = model.loyalty_fields(r["response"])
        member, tier = values["loyalty_acct_id"], (values["loyalty_member_current_tier"] or "").strip(" ").lower()
        if member and tier:
            at = model.naive_utc(r["response_time"])
            moments[member][at] = max(tier, moments[member].get(at, ""))
    bought = defaultdict(list)
    chosen = model.latest(tables["responses"])
    for m in tables["valid"]:
        amount = model.money(model.payment(m)["tender_total"])
        bought[model.enrich(m, chosen, keyed=True)["loyalty_acct_id"]].append((model.naive_utc(m["publish_time"]), amount or 0))
    times = [model.naive_utc(m["publish_time"]) for m in tables["messages"]]
    want = defaultdict(lambda: [0, set(), 0, 0, Decimal("0.00"), Decimal("0.00")])
    for member, tiers in moments.items():
        ordered = sorted(tiers.items())
        for (_, before), (at, tier) in zip(ordered, ordered[1:]):
            if tier != before and min(times) + week <= at <= max(times) - week:
                sums = want[before, tier]
                sums[0] += 1
                sums[1].add(member)
                for side, (start, end) in enumerate(((at - week, at), (at, at + week))):
                    amounts = [amount for time, amount in bought[member] if start <= time < end]
                    sums[2 + side] += len(amounts)
                    sums[4 + side] += sum(amounts)
    names = ("changes", "members", "purchases_before", "purchases_after", "spend_before", "spend_after")
    rows = [dict(previous_tier=a, tier=b, **dict(zip(names, (n, len(who), *rest)))) for (a, b), (n, who, *rest) in want.items()]
    check(q.tier_change_effect(spark, tables["dir"]), rows)


def _kept_items(m):
    """The elements of LineItem that ``model.lines`` keeps."""
    items = model.get(m["doc"], "Transaction", "RetailTransaction", "LineItem")
    return [x for x in items if "SequenceNumber" in x and isinstance(x.get("Sale"), dict) and all(k in x["Sale"] for k in model.SALE)]


def test_voided_sales_audit(spark, tables):
    tills = {}
    for m in tables["valid"]:
        head = model.header(m)
        till = tills.setdefault((head["retailstoreid"], head["workstationid"]), [0, 0, 0, 0, Decimal("0.00"), Decimal("0.00")])
        cancelled = model.text(model.get(m["doc"], "Transaction", "-CancelFlag")) == "true"
        till[0] += 1
        till[1] += cancelled
        for x in _kept_items(m):
            void = model.text(x.get("-VoidFlag")) == "true"
            amount = model.money(model.text(x["Sale"]["ExtendedDiscountAmount"])) or 0
            till[2] += 1
            till[3] += void
            till[4] += amount
            till[5] += amount if void or cancelled else 0
    names = ["transactions", "cancelled", "sale_lines", "void_lines", "booked_amount", "overstated_amount"]
    want = [dict(retailstoreid=s, workstationid=w, **dict(zip(names, counts))) for (s, w), counts in tills.items()]
    check(q.voided_sales_audit(spark, tables["dir"]), want)


def test_department_affinity(spark, tables):
    alone, pairs, total = Counter(), Counter(), 0
    for m in tables["valid"]:
        held = set()
        for x in _kept_items(m):
            ids = x["Sale"].get("ItemID")
            for i in ids if isinstance(ids, list) else [ids]:
                if isinstance(i, dict) and model.text(i.get("-Type")) == "POSDepartment" and model.text(i.get("#text")):
                    held.add(model.text(i["#text"]))
        total += bool(held)
        alone.update(held)
        pairs.update(combinations(sorted(held), 2))
    want = [
        dict(department_a=a, department_b=b, baskets=n, baskets_a=alone[a], baskets_b=alone[b], lift=n * total / (alone[a] * alone[b]))
        for (a, b), n in pairs.items()
    ]
    check(q.department_affinity(spark, tables["dir"]), want)


# ---------------------------------------------------------------- live answers, upkeep and members


def test_member_value_scores(spark, tables):
    chosen = model.latest(tables["responses"])
    members = defaultdict(list)
    for m in tables["valid"]:
        party = model.enrich(m, chosen, keyed=True)["party_id"]
        if party:
            members[party].append((model.header(m)["businessdaydate"], model.money(model.payment(m)["tender_total"])))
    values = {
        party: (
            max((d for day, _ in bought if (d := model.iso_date(day))), default=None),
            len(bought),
            sum((amount for _, amount in bought if amount is not None), Decimal("0.00")),
        )
        for party, bought in members.items()
    }
    names = ["last_business_day", "transactions", "spend"]
    want = []
    for party, value in values.items():
        row = dict(zip(names, value), party_id=party)
        for i, score in enumerate(["recency_score", "frequency_score", "spend_score"]):
            lower = sum((v[i] is not None, v[i]) < (value[i] is not None, value[i]) for v in values.values())
            row[score] = 1 + 5 * lower // len(values)
        want.append(row)
    check(q.member_value_scores(spark, tables["dir"]), want)


def test_document_layout_inventory(spark, tables):
    def walk(value, path):
        kind = {dict: "object", list: "array", bool: "boolean", type(None): "null", int: "number"}.get(type(value), "string")
        inner = [(v, f"{path}.{k}") for k, v in value.items()] if kind == "object" else [(v, f"{path}[]") for v in value] if kind == "array" else []
        return [(path, kind)] + [found for v, p in inner for found in walk(v, p)]

    documents, occurrences = Counter(), Counter()
    for m in tables["routed"]:
        if m["doc"] is not model.ABSENT:
            found = [(*value, m["publish_time"].date()) for value in walk(m["doc"], "$")]
            occurrences.update(found)
            documents.update(set(found))
    want = [dict(path=k[0], type=k[1], publish_day=k[2], documents=n, occurrences=occurrences[k]) for k, n in documents.items()]
    check(q.document_layout_inventory(spark, tables["dir"]), want)


def test_member_retention_cohorts(spark, tables):
    chosen = model.latest(tables["responses"])
    weeks = defaultdict(lambda: defaultdict(Decimal))
    for m in tables["valid"]:
        party, day = model.enrich(m, chosen, keyed=True)["party_id"], model.iso_date(model.header(m)["businessdaydate"])
        if party and day:
            weeks[party][day - dt.timedelta(days=day.weekday())] += model.money(model.payment(m)["tender_total"]) or 0
    active, spend = Counter(), defaultdict(Decimal)
    for bought in weeks.values():
        for week, amount in bought.items():
            key = min(bought), (week - min(bought)).days // 7
            active[key] += 1
            spend[key] += amount
    want = [
        dict(cohort_week=c, weeks_later=n, members=active[c, 0], active=a, retention=a / active[c, 0], spend=spend[c, n]) for (c, n), a in active.items()
    ]
    check(q.member_retention_cohorts(spark, tables["dir"]), want)
