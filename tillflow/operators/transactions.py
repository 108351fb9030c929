"""Parsing, validation and field extraction of POS transaction documents.

A document is parsed once (see ``tillflow.functions.json.with_parsed``) and
every field is then read by path from the parsed value.  Paths, with
``T = $.Transaction`` and ``R`` the request of the chosen receipt::

    retailstoreid      T.RetailStoreID
    workstationid      T.WorkstationID
    businessdaydate    T.BusinessDayDate
    operatorname       T.OperatorID['-OperatorName']
    itemcount          T.RetailTransaction.ItemCount
    tender_total       R.TENDER_TOTAL
    tender_type        R.TENDER.TENDER_TYPE
    transaction_discount_amount
                       R.TRANSACTION_DISCOUNTS.DISCOUNT_LINE.TRANSACTION_DISCOUNT_AMOUNT
    taxtotal           R.TAXTOTAL
    barcode            R.BARCODE

where R = T['stmt:TransactionExtension']['stmt:Receipt'][index].receipt.request.
The job reads the receipt at index 1, the second one (the customer copy),
and the index is a parameter.

Validation assigns ``reject_reason``, the first rule that fails, in order:

    malformed_json       payload NULL, empty, not strict JSON, or not an object
    missing_transaction  Transaction absent or not an object
    bad_receipt          R absent or not an object
    missing_field        one of the ten paths absent (a JSON null is present;
                         a path through an array, such as TENDER given as a
                         list, is absent)
    bad_line_items       LineItem absent, not an array, or holding a non-object

A valid document has ``reject_reason`` NULL.  An empty LineItem array, or one
without sale lines, is valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json import ROOT, at, is_object, let, present, text_at, variant_text, with_parsed
from tillflow.functions.text import utf8_text

RECEIPT_INDEX = 1

TRANSACTION = (ROOT, "Transaction")
LINE_ITEMS = (*TRANSACTION, "RetailTransaction", "LineItem")

# Header fields read from T, in table order.
HEADER_PATHS = {
    "retailstoreid": (*TRANSACTION, "RetailStoreID"),
    "workstationid": (*TRANSACTION, "WorkstationID"),
    "businessdaydate": (*TRANSACTION, "BusinessDayDate"),
    "operatorname": (*TRANSACTION, "OperatorID", "-OperatorName"),
    "itemcount": (*TRANSACTION, "RetailTransaction", "ItemCount"),
}

# Payment fields read from the receipt request R, in table order.
RECEIPT_PATHS = {
    "tender_total": ("TENDER_TOTAL",),
    "tender_type": ("TENDER", "TENDER_TYPE"),
    "transaction_discount_amount": ("TRANSACTION_DISCOUNTS", "DISCOUNT_LINE", "TRANSACTION_DISCOUNT_AMOUNT"),
    "taxtotal": ("TAXTOTAL",),
    "barcode": ("BARCODE",),
}

# Output name of each sale-line field and the key it is read from under Sale.
SALE_FIELDS = {
    "item_type": "-ItemType",
    "unit_list_price": "UnitListPrice",
    "regular_sales_unit_price": "ActualSalesUnitPrice",
    "extended_discount_amount": "ExtendedDiscountAmount",
    "quantity": "Quantity",
}

REJECT_REASONS = ("malformed_json", "missing_transaction", "bad_receipt", "missing_field", "bad_line_items")

def receipt_path(index: int = RECEIPT_INDEX) -> tuple:
    return (*TRANSACTION, "stmt:TransactionExtension", "stmt:Receipt", index, "receipt", "request")


def parse_documents(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``doc``: the payload decoded as UTF-8 (bad bytes become U+FFFD) and parsed once."""
    return with_parsed(messages, utf8_text(payload), "doc")


def header_field(name: str, doc: str = "doc") -> Column:
    """One of the five header fields as text."""
    return text_at(doc, *HEADER_PATHS[name])


def receipt_field(name: str, doc: str = "doc", index: int = RECEIPT_INDEX) -> Column:
    """One of the five payment fields of receipt ``index`` as text."""
    return text_at(doc, *receipt_path(index), *RECEIPT_PATHS[name])


def header_columns(doc: str = "doc") -> list[Column]:
    return [header_field(name, doc).alias(name) for name in HEADER_PATHS]


def receipt_columns(doc: str = "doc", index: int = RECEIPT_INDEX) -> list[Column]:
    return [receipt_field(name, doc, index).alias(name) for name in RECEIPT_PATHS]


def line_item_objects(doc: str = "doc") -> Column:
    """LineItem as an array with NULL for each non-object element; NULL when absent or not an array.

    Only the shape is read: no element is copied out of the document.
    """
    return at(doc, *LINE_ITEMS, as_type="array<struct<>>")


def kept_line_items(
    doc: str = "doc", line_keys: Sequence[str] = (), sale_keys: Sequence[str] = (), items: Column | None = None
) -> Column:
    """The LineItem elements that are sale lines, in document order, as structs of variants.

    A line is kept when SequenceNumber is present and Sale is an object
    holding all five sale keys (a JSON null counts as present).  Tax,
    discount and tender lines, sale lines missing a key and non-object Sale
    values are dropped silently; void flags play no part.

    Only SequenceNumber, the five sale keys and the further ``line_keys`` and
    ``sale_keys`` are copied out of the document.  The cast is lenient per
    element and per field: a non-object element, or a Sale that is not an
    object, becomes NULL on its own.

    With ``items``, the lines are read from this value instead of the
    document; there a single object is the only line.
    """
    sale = ", ".join(f"`{key}`: variant" for key in (*SALE_FIELDS.values(), *sale_keys))
    line = "".join(f"`{key}`: variant, " for key in ("SequenceNumber", *line_keys))
    element = f"struct<{line}Sale: struct<{sale}>>"
    if items is None:
        lines = at(doc, *LINE_ITEMS, as_type=f"array<{element}>")
    else:
        lines = let(items, lambda v: F.coalesce(at(v, as_type=f"array<{element}>"), F.array(at(v, as_type=element))))
    return F.filter(
        lines,
        lambda c: _all(
            [c["SequenceNumber"].isNotNull(), c["Sale"].isNotNull()]
            + [c["Sale"][key].isNotNull() for key in SALE_FIELDS.values()]
        ),
    )


def sale_lines(doc: str = "doc", items: Column | None = None) -> Column:
    """The kept sale lines (see ``kept_line_items``) as an array of six-string structs."""
    return F.transform(
        kept_line_items(doc, items=items),
        lambda c: F.struct(
            variant_text(c["SequenceNumber"]).alias("sequence_number"),
            *[variant_text(c["Sale"][key]).alias(name) for name, key in SALE_FIELDS.items()],
        ),
    )


def reject_reason(doc: str = "doc", index: int = RECEIPT_INDEX) -> Column:
    """The first failing validation rule, or NULL for a valid document."""
    receipt = receipt_path(index)
    fields_present = [present(doc, *path) for path in HEADER_PATHS.values()] + [
        present(doc, *receipt, *path) for path in RECEIPT_PATHS.values()
    ]
    items = line_item_objects(doc)
    return (
        F.when(~is_object(doc, ROOT), F.lit("malformed_json"))
        .when(~is_object(doc, *TRANSACTION), F.lit("missing_transaction"))
        .when(~is_object(doc, *receipt), F.lit("bad_receipt"))
        .when(~_all(fields_present), F.lit("missing_field"))
        .when(items.isNull() | F.exists(items, lambda x: x.isNull()), F.lit("bad_line_items"))
    )


def _all(conditions: list[Column]) -> Column:
    result = conditions[0]
    for condition in conditions[1:]:
        result = result & condition
    return result


def route_messages(messages: DataFrame, index: int = RECEIPT_INDEX) -> DataFrame:
    """Envelope rows with ``doc`` (the parsed payload) and ``reject_reason`` added.

    No row is dropped: the valid and rejected streams are the two sides of a
    filter on ``reject_reason``, and a rejected row keeps its original
    message.
    """
    parsed = parse_documents(messages)
    return parsed.withColumn("reject_reason", reject_reason("doc", index))


def valid(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("reject_reason").isNull())


def rejected(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("reject_reason").isNotNull())


def parse_transactions(routed: DataFrame) -> DataFrame:
    """message_id and the five header fields, for documents with a Transaction object."""
    return routed.where(
        F.col("reject_reason").isNull() | ~F.col("reject_reason").isin("malformed_json", "missing_transaction")
    ).select("message_id", *header_columns())


def extract_receipt(routed: DataFrame, index: int = RECEIPT_INDEX) -> DataFrame:
    """message_id and the five payment fields of receipt ``index``.

    With the default index the rows are those whose second receipt request is
    an object (valid, missing_field or bad_line_items).  With another index
    the rows are those with a Transaction object and an object request at that
    index, whatever the later rules say.
    """
    if index == RECEIPT_INDEX:
        rows = routed.where(
            F.col("reject_reason").isNull() | F.col("reject_reason").isin("missing_field", "bad_line_items")
        )
    else:
        rows = routed.where(
            F.col("reject_reason").isNull() | ~F.col("reject_reason").isin("malformed_json", "missing_transaction")
        ).where(is_object("doc", *receipt_path(index)))
    return rows.select("message_id", *receipt_columns("doc", index))


def extract_sale_lines(routed: DataFrame) -> DataFrame:
    """One row per kept sale line of each valid document, with its 0-based line_index."""
    lines = valid(routed).select("message_id", F.posexplode(sale_lines()).alias("line_index", "line"))
    return lines.select("message_id", F.col("line_index").cast("int").alias("line_index"), "line.*")
