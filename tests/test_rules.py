"""Validation, extraction, enrichment and dedup rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

import documents as docs
import pytest
from pyspark.sql import functions as F

from tillflow.functions.json import END
from tillflow.operators import transactions as tx
from tillflow.operators.dedup import dedup_by_id
from tillflow.operators.history import dead_letters, event_history, transaction_rows
from tillflow.operators.loyalty import LOYALTY_FIELDS, enrich_loyalty_constant, enrich_loyalty_keyed, prepare_responses
from tillflow.plans.layouts import document_layout_inventory

NOW = dt.datetime(2026, 4, 1)


def frame(spark, rows):
    return spark.createDataFrame(rows, docs.ENVELOPE_DDL)


def reasons(spark, payloads):
    rows = [docs.message(f"m{i}", p) for i, p in enumerate(payloads)]
    got = {r["message_id"]: r["reject_reason"] for r in tx.route_messages(frame(spark, rows)).collect()}
    return [got[f"m{i}"] for i in range(len(payloads))]


def drop(*keys):
    def change(doc):
        target = doc
        for key in keys[:-1]:
            target = target[key]
        del target[keys[-1]]

    return change


def test_malformed_json(spark):
    # Deliberately broken payloads, made up for the test.
    text = docs.encode(docs.document()).decode()
    payloads = [
        text.replace('"007",', '"007"', 1),  # lost comma
        text[:-1],  # cut short
        b"",
        None,
        "[1, 2]",
        "{'Transaction': {}}",
        '{"Transaction": {}, "Transaction": {}}',
        b"a\xffb",
        '"just a string"',
    ]
    assert reasons(spark, payloads) == ["malformed_json"] * len(payloads)


def test_missing_transaction(spark):
    payloads = ["{}", '{"transaction": {}}', '{"Transaction": "x"}', '{"Transaction": null}']
    assert reasons(spark, payloads) == ["missing_transaction"] * len(payloads)


def test_bad_receipt(spark):
    def one_receipt(doc):
        receipts = doc["Transaction"]["stmt:TransactionExtension"]["stmt:Receipt"]
        del receipts[1]

    def receipt_object(doc):
        ext = doc["Transaction"]["stmt:TransactionExtension"]
        ext["stmt:Receipt"] = ext["stmt:Receipt"][1]

    def request_string(doc):
        doc["Transaction"]["stmt:TransactionExtension"]["stmt:Receipt"][1]["receipt"]["request"] = "x"

    payloads = [docs.changed(one_receipt), docs.changed(receipt_object), docs.changed(request_string)]
    assert reasons(spark, payloads) == ["bad_receipt"] * 3


def test_missing_field(spark):
    header = [("Transaction", k) for k in ("RetailStoreID", "WorkstationID", "BusinessDayDate")] + [
        ("Transaction", "OperatorID", "-OperatorName"),
        ("Transaction", "OperatorID"),
        ("Transaction", "RetailTransaction", "ItemCount"),
    ]
    payloads = [docs.changed(drop(*keys)) for keys in header]
    for key in ("BARCODE", "TENDER_TOTAL", "TAXTOTAL", "TENDER", "TRANSACTION_DISCOUNTS"):
        payloads.append(docs.changed(lambda d, key=key: docs.request(d).pop(key)))

    def tender_list(doc):
        docs.request(doc)["TENDER"] = [docs.request(doc)["TENDER"]]

    def discount_list(doc):
        discounts = docs.request(doc)["TRANSACTION_DISCOUNTS"]
        discounts["DISCOUNT_LINE"] = [discounts["DISCOUNT_LINE"]]

    payloads += [docs.changed(tender_list), docs.changed(discount_list)]
    assert reasons(spark, payloads) == ["missing_field"] * len(payloads)


def test_bad_line_items(spark):
    def items(value):
        return docs.changed(lambda d: d["Transaction"]["RetailTransaction"].__setitem__("LineItem", value))

    payloads = [
        docs.changed(drop("Transaction", "RetailTransaction", "LineItem")),
        items({"SequenceNumber": "0"}),
        items(["x"]),
        items([None]),
        items([{"SequenceNumber": "0"}, 3]),
    ]
    assert reasons(spark, payloads) == ["bad_line_items"] * len(payloads)


def _events(spark, payloads):
    rows = [docs.message(f"m{i}", p) for i, p in enumerate(payloads)]
    routed = tx.route_messages(frame(spark, rows))
    events = event_history(transaction_rows(tx.valid(routed)).orderBy("message_id"), NOW)
    return [r.asDict(recursive=True) for r in events.collect()]


def test_valid_document_fields(spark):
    (row,) = _events(spark, [docs.document()])
    assert row["retailstoreid"] == "00042"
    assert row["operatorname"] == "op3"
    # The second receipt is read, not the merchant copy.
    assert row["barcode"] == "B0001" and row["tender_type"] == "Cash"
    assert row["transaction_discount_amount"] == "2.00"
    assert row["processedTime"] == NOW
    # The actual price is filed as regular_sales_unit_price; the tax line is dropped.
    assert row["line_items"] == [
        {
            "sequence_number": "0",
            "item_type": "Stock",
            "unit_list_price": "10.00",
            "regular_sales_unit_price": "9.00",
            "extended_discount_amount": "18.00",
            "quantity": "2.00",
        }
    ]


def test_line_item_edge_cases(spark):
    def items(value):
        return docs.changed(lambda d: d["Transaction"]["RetailTransaction"].__setitem__("LineItem", value))

    sale = docs.transaction(docs.document())["RetailTransaction"]["LineItem"][0]
    no_quantity = {"SequenceNumber": "5", "Sale": {k: v for k, v in sale["Sale"].items() if k != "Quantity"}}
    void = {"SequenceNumber": "6", "Sale": dict(sale["Sale"], **{"-VoidFlag": "true"})}
    null_price = {"SequenceNumber": "7", "Sale": dict(sale["Sale"], ActualSalesUnitPrice=None)}
    rows = _events(
        spark,
        [
            items([]),
            items([{"SequenceNumber": "1", "Tax": {"Amount": "1"}}]),
            items([no_quantity, {"SequenceNumber": "2", "Sale": "x"}, void, null_price]),
        ],
    )
    assert rows[0]["line_items"] == [] and rows[1]["line_items"] == []
    kept = rows[2]["line_items"]
    assert [line["sequence_number"] for line in kept] == ["6", "7"]
    assert kept[1]["regular_sales_unit_price"] is None


def test_value_rule(spark):
    def count(value):
        return docs.changed(lambda d: d["Transaction"]["RetailTransaction"].__setitem__("ItemCount", value))

    def name(value):
        return docs.changed(lambda d: d["Transaction"]["OperatorID"].__setitem__("-OperatorName", value))

    rows = _events(spark, [count(1), count(None), name(" Zoë "), name({"b": [1, "x"]}), count(True)])
    assert rows[0]["itemcount"] == "1"
    assert rows[1]["itemcount"] is None
    assert rows[2]["operatorname"] == " Zoë "
    assert rows[3]["operatorname"] == '{"b":[1,"x"]}'
    assert rows[4]["itemcount"] == "true"


def test_invalid_utf8_inside_valid_document(spark):
    text = docs.encode(docs.changed(lambda d: d["Transaction"]["OperatorID"].__setitem__("-OperatorName", "opX")))
    payload = text.replace(b"opX", b"op\xff")
    (row,) = _events(spark, [payload])
    assert row["operatorname"] == "op�"


def test_dead_letters_keep_message(spark):
    # Made-up rejected messages: invalid UTF-8, no payload, an empty one.
    rows = [
        docs.message("a", b"a\xffb", {"z": "1", "id": "k", "b": "2"}),
        docs.message("b", None, None),
        docs.message("c", b"", {}),
    ]
    routed = tx.route_messages(frame(spark, rows))
    letters = {
        None if r["payloadBytes"] is None else bytes(r["payloadBytes"]): r
        for r in dead_letters(tx.rejected(routed)).collect()
    }
    bad = letters[b"a\xffb"]
    assert [(kv["key"], kv["value"]) for kv in bad["attributes"]] == [("b", "2"), ("id", "k"), ("z", "1")]
    assert bad["payloadString"] == "a�b"
    assert letters[None]["attributes"] == [] and letters[None]["payloadString"] is None
    assert letters[b""]["payloadString"] == ""


def test_dedup_rules(spark):
    payload = docs.document()
    rows = [
        docs.message("m1", payload, {"id": "x"}, seconds=5),
        docs.message("m0", payload, {"id": "x"}, seconds=5),  # same time, smaller message id wins
        docs.message("m2", payload, {"id": "x"}, seconds=9),
        docs.message("m3", payload, {"id": " x"}, seconds=1),  # leading space is another id
        docs.message("m4", payload, None),
        docs.message("m5", payload, {"id": ""}),
        docs.message("m6", payload, {"store": "1"}),
        docs.message("m6", payload, {"store": "1"}),  # the same delivery read twice
        docs.message("m7", payload, {"id": "old"}, seconds=-10**7),  # very old but unseen
    ]
    got = {r["message_id"]: r["id"] for r in dedup_by_id(frame(spark, rows)).collect()}
    assert got == {"m0": "x", "m3": " x", "m4": None, "m5": None, "m6": None, "m7": "old"}


def _valid(spark, payloads):
    rows = [docs.message(f"m{i}", p) for i, p in enumerate(payloads)]
    return transaction_rows(tx.valid(tx.route_messages(frame(spark, rows))))


def test_constant_enrichment(spark):
    (row,) = enrich_loyalty_constant(_valid(spark, [docs.document()]), NOW).collect()
    assert [row[f] for f in LOYALTY_FIELDS] == ["34", "7373", "Female", "Active", "Platinum", "Gold", "Order_Placed"]
    assert row["loyalty_event_time"] == NOW


@pytest.mark.parametrize(
    "response, expected, timed",
    [
        (None, [""] * 7, False),
        ("{not json", [""] * 7, False),
        ('{"error": {"code": 5}}', [""] * 7, False),
        ('{"Loyalty": "x"}', [""] * 7, False),
        (
            '{"Loyalty": {"party_id": 10000773, "loyalty_acct_id": "A1", "gender": "F", "loyalty_member_status": "Active",'
            ' "loyalty_member_previous_tier": "Gold", "loyalty_event_type": "Order_Placed"}}',
            ["10000773", "A1", "F", "Active", "", "", ""],
            False,
        ),
        (
            '{"Loyalty": {"party_id": null, "loyalty_acct_id": "A1", "gender": "F", "loyalty_member_status": "Active",'
            ' "loyalty_member_current_tier": " gold ", "loyalty_member_previous_tier": "Gold", "loyalty_event_type": "T"}}',
            [None, "A1", "F", "Active", " gold ", "Gold", "T"],
            True,
        ),
    ],
)
def test_keyed_enrichment(spark, response, expected, timed):
    valid = _valid(spark, [docs.document(), docs.changed(lambda d: docs.request(d).__setitem__("BARCODE", "other"))])
    answers = spark.createDataFrame(
        [("B0001", dt.datetime(2026, 3, 2), response), ("B0001", dt.datetime(2026, 3, 1), '{"Loyalty": {}}')],
        "barcode string, response_time timestamp, response string",
    )
    enriched = {r["barcode"]: r for r in enrich_loyalty_keyed(valid, prepare_responses(answers), NOW).collect()}
    assert len(enriched) == 2
    row = enriched["B0001"]
    assert [row[f] for f in LOYALTY_FIELDS] == expected
    assert (row["loyalty_event_time"] == NOW) if timed else (row["loyalty_event_time"] is None)
    unmatched = enriched["other"]
    assert [unmatched[f] for f in LOYALTY_FIELDS] == [""] * 7 and unmatched["loyalty_event_time"] is None


def test_route_keeps_every_row(spark):
    payloads = [docs.document(), "{}", None, b"\x00\x01", docs.changed(drop("Transaction", "WorkstationID"))]
    rows = [docs.message(f"m{i}", p) for i, p in enumerate(payloads)]
    routed = tx.route_messages(frame(spark, rows))
    assert routed.count() == len(payloads)
    assert tx.valid(routed).count() + tx.rejected(routed).count() == len(payloads)
    assert routed.where(F.col("reject_reason").isNull()).count() == 1


def test_event_time_horizon(spark):
    from tillflow.operators.dedup import dedup_within_event_time

    payload = docs.document()
    minute = 60
    rows = [
        docs.message("a0", payload, {"id": "a"}, seconds=0),
        docs.message("a1", payload, {"id": "a"}, seconds=9 * minute),  # within ten minutes of a0
        docs.message("a2", payload, {"id": "a"}, seconds=18 * minute),  # within ten minutes of a1: still a repeat
        docs.message("a3", payload, {"id": "a"}, seconds=28 * minute + 1),  # quiet for over ten minutes: passes
        docs.message("a4", payload, {"id": "a"}, seconds=38 * minute + 1),  # exactly ten minutes later: repeat
        docs.message("b0", payload, {"id": "b"}, seconds=5),
        docs.message("b1", payload, {"id": "b"}, seconds=5),  # same time, larger message id: repeat
        docs.message("n0", payload, None, seconds=0),
        docs.message("n0", payload, None, seconds=0),
    ]
    got = sorted(r["message_id"] for r in dedup_within_event_time(frame(spark, rows)).collect())
    assert got == ["a0", "a3", "b0", "n0"]


def test_dedup_by_another_attribute(spark):
    payload = docs.document()
    rows = [
        docs.message("m1", payload, {"txn": "a", "id": "1"}, seconds=1),
        docs.message("m2", payload, {"txn": "a", "id": "2"}, seconds=2),
    ]
    got = [(r["message_id"], r["id"]) for r in dedup_by_id(frame(spark, rows), id_attr="txn").collect()]
    assert got == [("m1", "a")]


def test_enrich_loyalty_picks_the_form(spark):
    from tillflow.operators.loyalty import enrich_loyalty

    valid = _valid(spark, [docs.document()])
    (constant,) = enrich_loyalty(valid, now=NOW).collect()
    assert constant["party_id"] == "34"
    answers = spark.createDataFrame(
        [("B0001", dt.datetime(2026, 3, 2), '{"Loyalty": {"party_id": "9"}}')],
        "barcode string, response_time timestamp, response string",
    )
    (keyed,) = enrich_loyalty(valid, answers, NOW).collect()
    assert keyed["party_id"] == "9" and keyed["loyalty_acct_id"] == "" and keyed["loyalty_event_time"] is None


def test_invalid_sequences_become_one_replacement_per_maximal_subpart(spark):
    # Made-up payloads with invalid UTF-8: an encoded surrogate, an overlong form, a cut sequence.
    rows = [docs.message("s", b"a\xed\xa0\x80b"), docs.message("o", b"a\xc0\xafb"), docs.message("c", b"a\xe2\x82b")]
    letters = {
        bytes(r["payloadBytes"]): r["payloadString"] for r in dead_letters(tx.rejected(tx.route_messages(frame(spark, rows)))).collect()
    }
    assert letters[b"a\xed\xa0\x80b"] == "a���b"
    assert letters[b"a\xc0\xafb"] == "a��b"
    assert letters[b"a\xe2\x82b"] == "a�b"


def test_late_arrivals_read_only_exact_calendar_dates(spark):
    from tillflow.plans.reports import late_arrivals

    def day(value):
        return docs.changed(lambda d: d["Transaction"].__setitem__("BusinessDayDate", value))

    # Made-up business days; publish time is 2026-03-01 12:00 UTC plus the offset.
    cases = {
        "ok": (day("2026-02-27"), 0),
        "same_day": (day("2026-03-01"), 0),
        "bad_day": (day("2026-02-30"), 0),
        "short": (day("2026-2-27"), 0),
        "padded": (day(" 2026-02-27"), 0),
        "newline": (day("2026-02-27\n"), 0),
        "next_utc_day": (day("2026-02-28"), 13 * 3600),
    }
    rows = [docs.message(name, payload, seconds=offset) for name, (payload, offset) in cases.items()]
    got = {r["message_id"]: r["days_late"] for r in late_arrivals(tx.route_messages(frame(spark, rows))).collect()}
    assert got == {"ok": 2, "next_utc_day": 2}


def test_itemcount_is_compared_as_text(spark):
    from tillflow.plans.reports import itemcount_mismatch

    def count(value):
        return docs.changed(lambda d: d["Transaction"]["RetailTransaction"].__setitem__("ItemCount", value))

    # The made-up base document keeps one sale line.
    rows = [docs.message(n, count(v)) for n, v in [("a", "1"), ("b", " 1"), ("c", "1.0"), ("d", None), ("e", 1), ("f", "2")]]
    got = {r["message_id"]: (r["itemcount"], r["kept_lines"]) for r in itemcount_mismatch(tx.route_messages(frame(spark, rows))).collect()}
    assert got == {"b": (" 1", 1), "c": ("1.0", 1), "d": (None, 1), "f": ("2", 1)}


def test_sales_per_store_day_keep_null_groups_and_unreadable_totals(spark):
    from decimal import Decimal

    from tillflow.plans.reports import store_day_sales

    def store_total(store, total):
        def change(d):
            d["Transaction"]["RetailStoreID"] = store
            docs.request(d)["TENDER_TOTAL"] = total

        return docs.changed(change)

    cases = [("a", store_total(None, "1.50")), ("b", store_total(None, "2")), ("c", store_total(None, "1e3")), ("d", store_total("9", "x"))]
    events = event_history(transaction_rows(tx.valid(tx.route_messages(frame(spark, [docs.message(n, p) for n, p in cases])))), NOW)
    got = {r["retailstoreid"]: (r["transactions"], r["sale_lines"], r["tender_total"], r["unreadable_totals"]) for r in store_day_sales(events).collect()}
    assert got == {None: (3, 3, Decimal("3.50"), 1), "9": (1, 1, Decimal("0.00"), 1)}


def test_numbers_are_read_as_they_are_written(spark):
    numbers = ["25.00", "0.10", "1e5", "-0", "12345678901234567890123456789012345678901234", "-1.50E+2", "7"]
    tricky = 'a "quoted" \\ [1.0, 2e3] \\'  # made-up name that holds escapes and numbers
    for number in numbers:

        def change(doc):
            doc["Transaction"]["RetailStoreID"] = "NUMBER"
            doc["Transaction"]["OperatorID"]["-OperatorName"] = tricky
            docs.request(doc)["TENDER_TOTAL"] = "NUMBER"
            doc["Transaction"]["RetailTransaction"]["LineItem"][0]["Sale"]["Quantity"] = "NUMBER"

        payload = docs.encode(docs.changed(change)).replace(b'"NUMBER"', number.encode())
        (row,) = transaction_rows(tx.valid(tx.route_messages(frame(spark, [docs.message("m", payload)])))).collect()
        assert (row["retailstoreid"], row["tender_total"], row["line_items"][0]["quantity"]) == (number,) * 3
        assert row["operatorname"] == tricky
    text = docs.encode(docs.document()).decode()
    broken = [text.replace('"00042"', bad) for bad in ("1.", "01.5", "1.5.2", "+1.5", ".5", "1e", '1.5"x"')]
    assert reasons(spark, broken) == ["malformed_json"] * len(broken)


def test_text_after_a_document_is_an_error_even_if_it_looks_like_the_end_marker(spark):
    text = docs.encode(docs.document()).decode()
    assert reasons(spark, [f'{text},"{END}"', f"{text} {{}}", f"{text} \n"]) == ["malformed_json", "malformed_json", None]


def test_layout_inventory_counts_every_value(spark):
    payloads = ['{"a": [1, 2.5, {"b": null}], "a.b": true, "": {}}', "[[], \"x\"]", "{broken", '{"a": {"b": false}}']
    rows = [docs.message(f"m{i}", payload) for i, payload in enumerate(payloads)]
    found = {(r["path"], r["type"]): (r["documents"], r["occurrences"]) for r in document_layout_inventory(frame(spark, rows)).collect()}
    assert found == {
        ("$", "object"): (2, 2), ("$", "array"): (1, 1), ("$.a", "array"): (1, 1), ("$.a", "object"): (1, 1), ("$.a[]", "number"): (1, 2),
        ("$.a[]", "object"): (1, 1), ("$.a[].b", "null"): (1, 1), ("$.a.b", "boolean"): (2, 2), ("$.", "object"): (1, 1),
        ("$[]", "array"): (1, 1), ("$[]", "string"): (1, 1),
    }
