"""A plain-Python model of the job's rules, used as a brute-force check in tests.

It reads the tables with pyarrow and applies each rule row by row, with the
standard library's JSON parser.  It shares no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

NOW = dt.datetime(2026, 4, 1)
RECEIPT = ("Transaction", "stmt:TransactionExtension", "stmt:Receipt")
HEADER = {
    "retailstoreid": ("RetailStoreID",),
    "workstationid": ("WorkstationID",),
    "businessdaydate": ("BusinessDayDate",),
    "operatorname": ("OperatorID", "-OperatorName"),
    "itemcount": ("RetailTransaction", "ItemCount"),
}
PAYMENT = {
    "tender_total": ("TENDER_TOTAL",),
    "tender_type": ("TENDER", "TENDER_TYPE"),
    "transaction_discount_amount": ("TRANSACTION_DISCOUNTS", "DISCOUNT_LINE", "TRANSACTION_DISCOUNT_AMOUNT"),
    "taxtotal": ("TAXTOTAL",),
    "barcode": ("BARCODE",),
}
SALE = ["-ItemType", "UnitListPrice", "ActualSalesUnitPrice", "ExtendedDiscountAmount", "Quantity"]
LOYALTY = [
    "party_id",
    "loyalty_acct_id",
    "gender",
    "loyalty_member_status",
    "loyalty_member_current_tier",
    "loyalty_member_previous_tier",
    "loyalty_event_type",
]
ABSENT = object()


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def naive_utc(ts):
    if ts is None:
        return None
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


# ---------------------------------------------------------------- JSON


def _no_duplicates(pairs):
    seen = {}
    for key, value in pairs:
        if key in seen:
            raise ValueError("duplicate key")
        seen[key] = value
    return seen


def _reject_constant(name):
    raise ValueError(name)


def _whole(text):
    return text if text == "-0" else int(text)


def parse(text):
    if text is None:
        return ABSENT
    try:
        return json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant, parse_float=str, parse_int=_whole)
    except (ValueError, RecursionError):
        return ABSENT


def decode(payload):
    return None if payload is None else bytes(payload).decode("utf-8", errors="replace")


def get(value, *keys):
    for key in keys:
        if isinstance(key, int):
            if not isinstance(value, list) or key >= len(value):
                return ABSENT
        elif not isinstance(value, dict) or key not in value:
            return ABSENT
        value = value[key]
    return value


def text(value):
    if value is ABSENT or value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return str(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


# ---------------------------------------------------------------- messages


def envelope(message_rows):
    out = []
    for r in message_rows:
        attrs = None if r["attributes"] is None else {kv["key"]: kv["value"] for kv in r["attributes"]}
        out.append(
            {
                "message_id": r["message_id"],
                "publish_time": naive_utc(r["publish_time"]),
                "attributes": attrs,
                "payload": None if r["payload"] is None else bytes(r["payload"]),
            }
        )
    return out


def usable_id(m):
    attrs = m["attributes"]
    if not attrs:
        return None
    value = attrs.get("id")
    return value if value else None


def dedup(messages):
    best = {}
    for m in messages:
        uid = usable_id(m)
        key = ("i", uid) if uid is not None else ("m", m["message_id"])
        current = best.get(key)
        if current is None or (m["publish_time"], m["message_id"]) < (current["publish_time"], current["message_id"]):
            best[key] = m
    return [dict(m, id=usable_id(m)) for m in best.values()]


# ---------------------------------------------------------------- routing


def route(m, index=1):
    doc = parse(decode(m["payload"]))
    m = dict(m, doc=doc)
    if not isinstance(doc, dict):
        return dict(m, reason="malformed_json")
    t = doc.get("Transaction", ABSENT)
    if not isinstance(t, dict):
        return dict(m, reason="missing_transaction")
    request = get(t, *RECEIPT[1:], index, "receipt", "request")
    if not isinstance(request, dict):
        return dict(m, reason="bad_receipt")
    if any(get(t, *p) is ABSENT for p in HEADER.values()) or any(get(request, *p) is ABSENT for p in PAYMENT.values()):
        return dict(m, reason="missing_field")
    items = get(t, "RetailTransaction", "LineItem")
    if not isinstance(items, list) or any(not isinstance(x, dict) for x in items):
        return dict(m, reason="bad_line_items")
    return dict(m, reason=None)


def header(m):
    t = m["doc"]["Transaction"]
    return {name: text(get(t, *p)) for name, p in HEADER.items()}


def payment(m, index=1):
    request = get(m["doc"], *RECEIPT, index, "receipt", "request")
    return {name: text(get(request, *p)) for name, p in PAYMENT.items()}


def lines(m):
    kept = []
    for x in get(m["doc"], "Transaction", "RetailTransaction", "LineItem"):
        sale = x.get("Sale", ABSENT)
        if "SequenceNumber" not in x or not isinstance(sale, dict) or any(k not in sale for k in SALE):
            continue
        kept.append(
            {
                "sequence_number": text(x["SequenceNumber"]),
                "item_type": text(sale["-ItemType"]),
                "unit_list_price": text(sale["UnitListPrice"]),
                "regular_sales_unit_price": text(sale["ActualSalesUnitPrice"]),
                "extended_discount_amount": text(sale["ExtendedDiscountAmount"]),
                "quantity": text(sale["Quantity"]),
            }
        )
    return kept


def routed(message_rows):
    return [route(m) for m in dedup(envelope(message_rows))]


# ---------------------------------------------------------------- loyalty


def loyalty_fields(response_text):
    doc = parse(response_text)
    y = get(doc, "Loyalty") if doc is not ABSENT else ABSENT
    values, ok = {}, True
    count = 0
    for name in LOYALTY:
        ok = ok and get(y, name) is not ABSENT
        values[name] = text(get(y, name)) if ok else ""
        count += 1 if ok else 0
    return values, count


def latest(response_rows):
    groups = defaultdict(list)
    for r in response_rows:
        groups[r["barcode"]].append(r)
    out = {}
    for barcode, group in groups.items():
        chosen = max(group, key=lambda r: (naive_utc(r["response_time"]), r["response"] is not None, r["response"] or ""))
        out[barcode] = dict(
            barcode=barcode,
            response_time=naive_utc(chosen["response_time"]),
            response=chosen["response"],
            responses=len(group),
        )
    return out


CONSTANT = (
    '{"Loyalty":{"party_id":"34","loyalty_acct_id":"7373","gender":"Female",'
    '"loyalty_member_status":"Active","loyalty_member_current_tier":"Platinum",'
    '"loyalty_member_previous_tier":"Gold","loyalty_event_type":"Order_Placed"}}'
)


def enrich(m, chosen=None, keyed=False):
    bc = payment(m)["barcode"]
    if keyed:
        hit = chosen.get(bc) if bc is not None else None
        values, count = loyalty_fields(hit["response"]) if hit else ({k: "" for k in LOYALTY}, 0)
    else:
        values, count = loyalty_fields(CONSTANT)
    return dict(message_id=m["message_id"], barcode=bc, **values, loyalty_event_time=NOW if count == 7 else None)


def event_row(m):
    return dict(**header(m), **payment(m), processedTime=NOW, line_items=lines(m))


def dead_letter_row(m):
    attrs = sorted((m["attributes"] or {}).items())
    return dict(
        attributes=[{"key": k, "value": v} for k, v in attrs],
        payloadString=decode(m["payload"]),
        payloadBytes=m["payload"],
    )


# ---------------------------------------------------------------- rejected sales


def first_object(value):
    if isinstance(value, list):
        return next((x for x in value if isinstance(x, dict)), None)
    return value if isinstance(value, dict) else None


def lenient(value, *keys):
    for key in keys:
        value = first_object(value)
        if value is None or key not in value:
            return ABSENT
        value = value[key]
    return value


def elements(value):
    return value if isinstance(value, list) else [value] if isinstance(value, dict) else []


def recovered_sale(m):
    """The event row of a rejected message that holds a sale, else None."""
    transaction = get(parse(decode(m["payload"])), "Transaction")
    if not isinstance(transaction, dict):
        return None
    receipts = elements(lenient(transaction, *RECEIPT[1:]))
    requests = [first_object(lenient(r, "receipt", "request")) for r in receipts[1:2] + receipts[:1]]
    request = next((r for r in requests if r is not None), None)
    if request is None:
        return None
    items = [x for x in elements(lenient(transaction, "RetailTransaction", "LineItem")) if isinstance(x, dict)]
    return dict(
        {name: text(lenient(transaction, *path)) for name, path in HEADER.items()}
        | {name: text(lenient(request, *path)) for name, path in PAYMENT.items()},
        processedTime=NOW,
        line_items=lines({"doc": {"Transaction": {"RetailTransaction": {"LineItem": items}}}}),
    )


MONEY = re.compile(r"-?[0-9]+(\.[0-9]{0,2})?")


def money(value):
    if value is None or not MONEY.fullmatch(value):
        return None
    return Decimal(value if not value.endswith(".") else value + "0").quantize(Decimal("0.01"))


def sha(payload):
    return hashlib.sha256(payload).hexdigest() if payload is not None else None


def iso_date(value):
    """A text's date if it is a real one written as yyyy-MM-dd."""
    if value is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return None
    try:
        return dt.date.fromisoformat(value)
    except ValueError:
        return None
