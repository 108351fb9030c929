"""Column expressions for bytes, text, money and times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable money amount: optional minus, digits, optional point with up to two digits
# (\z is the absolute end of input; $ would also accept a trailing line break).
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{0,2})?\z"


def utf8_text(payload: Column | str) -> Column:
    """Bytes decoded as UTF-8, each invalid byte sequence replaced by U+FFFD.

    NULL stays NULL and empty bytes give ''.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.make_valid_utf8(col.cast("string"))


def money(text: Column | str) -> Column:
    """A text amount as DECIMAL(28,2) when it is readable by MONEY_PATTERN, else NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(MONEY_PATTERN), col.try_cast("decimal(28,2)"))


def number(text: Column | str, precision: int, scale: int) -> Column:
    """A text as a decimal if it is digits with an optional '-' and at most ``scale`` decimals, and fits, else NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(rf"^-?[0-9]+(\.[0-9]{{0,{scale}}})?\z"), col.try_cast(f"decimal({precision},{scale})"))


def iso_date(text: Column | str) -> Column:
    """A text as a date when it is a real date written exactly as yyyy-MM-dd, else NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(col, "yyyy-MM-dd"))


def millis(ts: Column) -> Column:
    """A timestamp truncated to whole milliseconds, independent of the session time zone."""
    return F.timestamp_millis(F.unix_millis(ts))


def now_column(now: dt.datetime | Column | None) -> Column:
    """The run time as a millisecond timestamp column.

    A naive datetime is taken as UTC; a column (such as a micro-batch's
    arrival time) is truncated as it is.  None is the time at which the query
    starts.
    """
    if now is None:
        now = F.current_timestamp()
    if isinstance(now, Column):
        return millis(now)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_millis(F.lit((now - epoch) // dt.timedelta(milliseconds=1)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
