"""Join keys that keep rows which can never match from piling into one partition.

A left or anti join sends every row with a NULL key to the same partition.
Rows with a NULL barcode (or rejected messages passing through a lookup) can
never match, so they are keyed by their own message id in a separate key
space instead: ``b:<barcode>`` for real keys, ``m:<message_id>`` for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def answer_key(value: str = "barcode") -> Column:
    """Key of the looked-up side: ``b:<value>`` (NULL stays NULL)."""
    return F.concat(F.lit("b:"), F.col(value))


def lookup_key(value: str = "barcode", fallback: str = "message_id") -> Column:
    """Key of the probing side: ``b:<value>``, or ``m:<fallback>`` when the value is NULL."""
    return F.when(F.col(value).isNotNull(), answer_key(value)).otherwise(F.concat(F.lit("m:"), F.col(fallback)))
