"""Hand-built POS documents and messages for tests (all values are made up)."""

from __future__ import annotations

import copy
import datetime as dt
import json

BASE_TIME = dt.datetime(2026, 3, 1, 12, 0, 0)


def document() -> dict:
    """A minimal valid document with every path the job reads, plus decoys.

    The decoys are the first receipt, the regular price and a tax line.
    """
    return {
        "Transaction": {
            "RetailStoreID": "00042",
            "WorkstationID": "007",
            "BusinessDayDate": "2026-03-01",
            "OperatorID": {"-OperatorName": "op3"},
            "RetailTransaction": {
                "ItemCount": "1",
                "LineItem": [
                    {
                        "SequenceNumber": "0",
                        "Sale": {
                            "-ItemType": "Stock",
                            "UnitListPrice": "10.00",
                            "RegularSalesUnitPrice": "9.50",
                            "ActualSalesUnitPrice": "9.00",
                            "ExtendedDiscountAmount": "18.00",
                            "Quantity": "2.00",
                        },
                    },
                    {"SequenceNumber": "1", "Tax": {"Amount": "1.44"}},
                ],
            },
            "stmt:TransactionExtension": {
                "stmt:Receipt": [
                    {"receipt": {"request": {"BARCODE": "M0001", "TENDER_TOTAL": "19.44", "TAXTOTAL": "1.44",
                                             "TENDER": {"TENDER_TYPE": "CASH"},
                                             "TRANSACTION_DISCOUNTS": {"DISCOUNT_LINE": {"TRANSACTION_DISCOUNT_AMOUNT": "2.00"}}}}},
                    {"receipt": {"request": {"BARCODE": "B0001", "TENDER_TOTAL": "19.44", "TAXTOTAL": "1.44",
                                             "TENDER": {"TENDER_TYPE": "Cash"},
                                             "TRANSACTION_DISCOUNTS": {"DISCOUNT_LINE": {"TRANSACTION_DISCOUNT_AMOUNT": "2.00"}}}}},
                ]
            },
        }
    }


def transaction(doc: dict) -> dict:
    return doc["Transaction"]


def request(doc: dict, index: int = 1) -> dict:
    return doc["Transaction"]["stmt:TransactionExtension"]["stmt:Receipt"][index]["receipt"]["request"]


def changed(change) -> dict:
    """A copy of the base document with ``change(doc)`` applied in place."""
    doc = copy.deepcopy(document())
    change(doc)
    return doc


def encode(doc) -> bytes:
    return json.dumps(doc).encode()


def message(message_id: str, payload, attributes=None, seconds: int = 0) -> tuple:
    """An envelope row: (message_id, publish_time, attributes, payload)."""
    if isinstance(payload, (dict, list)):
        payload = encode(payload)
    elif isinstance(payload, str):
        payload = payload.encode()
    return (message_id, BASE_TIME + dt.timedelta(seconds=seconds), attributes, payload)


ENVELOPE_DDL = "message_id string, publish_time timestamp, attributes map<string,string>, payload binary"
