"""Fixed schemas of the inputs and of the three output tables.

Every business value in the output tables is text, as the tills send it:
amounts, counts and dates are not converted.  Only the two processing times
are timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Message envelope shared by every source: one row per broker delivery.
ENVELOPE = StructType(
    [
        StructField("message_id", StringType()),
        StructField("publish_time", TimestampType()),
        StructField("attributes", MapType(StringType(), StringType())),
        StructField("payload", BinaryType()),
    ]
)

KEY_VALUE = StructType([StructField("key", StringType()), StructField("value", StringType())])

# The message table as it is stored: attributes as a list of key/value records.
MESSAGE_TABLE = StructType(
    [
        StructField("message_id", StringType()),
        StructField("publish_time", TimestampType()),
        StructField("ordering_key", StringType()),
        StructField("attributes", ArrayType(KEY_VALUE)),
        StructField("payload", BinaryType()),
    ]
)

# Topic / partition / offset records of a log-structured broker.
BROKER_RECORDS = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField(
            "headers",
            ArrayType(StructType([StructField("key", StringType()), StructField("value", BinaryType())])),
        ),
    ]
)

# One row per file of a drop folder, as the binaryFile source returns it.
DOCUMENT_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

LOYALTY_RESPONSES = StructType(
    [
        StructField("barcode", StringType()),
        StructField("response_time", TimestampType()),
        StructField("response", StringType()),
    ]
)

# The six fields of a sale line, in table order.  regular_sales_unit_price holds
# the document's ActualSalesUnitPrice and extended_discount_amount its net line
# amount (ExtendedDiscountAmount): the names are kept for compatibility.
LINE_ITEM = StructType(
    [
        StructField("sequence_number", StringType()),
        StructField("item_type", StringType()),
        StructField("unit_list_price", StringType()),
        StructField("regular_sales_unit_price", StringType()),
        StructField("extended_discount_amount", StringType()),
        StructField("quantity", StringType()),
    ]
)

EVENT_HISTORY = StructType(
    [
        StructField("retailstoreid", StringType()),
        StructField("workstationid", StringType()),
        StructField("businessdaydate", StringType()),
        StructField("operatorname", StringType()),
        StructField("itemcount", StringType()),
        StructField("tender_total", StringType()),
        StructField("tender_type", StringType()),
        StructField("transaction_discount_amount", StringType()),
        StructField("taxtotal", StringType()),
        StructField("barcode", StringType()),
        StructField("processedTime", TimestampType()),
        StructField("line_items", ArrayType(LINE_ITEM)),
    ]
)

TIER_HISTORY = StructType(
    [
        StructField("party_id", StringType()),
        StructField("loyalty_acct_id", StringType()),
        StructField("loyalty_member_status", StringType()),
        StructField("loyalty_member_current_tier", StringType()),
        StructField("loyalty_member_previous_tier", StringType()),
        StructField("loyalty_event_type", StringType()),
        StructField("loyalty_event_time", TimestampType()),
    ]
)

DEAD_LETTERS = StructType(
    [
        StructField("attributes", ArrayType(KEY_VALUE)),
        StructField("payloadString", StringType()),
        StructField("payloadBytes", BinaryType()),
    ]
)


def ddl(schema: StructType) -> str:
    """Column list of a schema in DDL form, for error messages."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
