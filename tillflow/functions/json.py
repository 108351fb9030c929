"""Column expressions over parsed JSON documents.

Documents are parsed once into Spark's VARIANT type and then read by path.
Variant paths return NULL on a wrong shape element by element, which lets the
job tell an absent key from a JSON null and a bad line from a bad document.

The value rule used by every extraction: a JSON string gives its decoded text
unchanged, a number or boolean its JSON text, an object or array its compact
JSON text, and a JSON null or an absent path gives NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Key = str | int
ROOT = 0  # the first key of every path into a value parsed by with_parsed
END = "~end of document~"

# A JSON number, and a member whose number VARIANT keeps but not its spelling: with a point or
# exponent, of 18 digits or more, or minus zero.  (Within a string it does no harm.)
NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
RESPELLED = r":\s*+(?:-0|-?+(?:[0-9]++[.eE]|[0-9]{18}))"


def json_path(*keys: Key) -> str:
    """Variant path for a sequence of object keys and array indexes.

    Keys are written in bracket form so that ``:`` and ``-`` in names such as
    ``stmt:Receipt`` or ``-OperatorName`` need no escaping.
    """
    parts = []
    for key in keys:
        if isinstance(key, int):
            parts.append(f"[{key}]")
        else:
            if "'" in key:
                raise ValueError(f"quote in JSON key {key!r}")
            parts.append(f"['{key}']")
    return "$" + "".join(parts)


def at(doc: Column | str, *keys: Key, as_type: str = "variant") -> Column:
    """The value at a path, cast to ``as_type``; NULL when absent or of another shape."""
    return F.try_variant_get(doc, json_path(*keys), as_type)


def text_at(doc: Column | str, *keys: Key) -> Column:
    """The value at a path as text, by the value rule above."""
    return at(doc, *keys, as_type="string")


def present(doc: Column | str, *keys: Key) -> Column:
    """True when the path exists; a JSON null counts as present."""
    return at(doc, *keys).isNotNull()


def is_object(doc: Column | str, *keys: Key) -> Column:
    """True when the value at the path is a JSON object."""
    return at(doc, *keys, as_type="struct<>").isNotNull()


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def first_object(value: Column) -> Column:
    """A JSON object as it is, an array's first object for an array, else NULL."""
    return let(value, lambda v: F.when(is_object(v), v).otherwise(F.get(F.filter(at(v, as_type="array<variant>"), lambda x: is_object(x)), F.lit(0))))


def variant_text(value: Column) -> Column:
    """Text of a variant value by the value rule; NULL for SQL NULL or JSON null."""
    return F.try_variant_get(value, "$", "string")


def _numbers_as_text(text: Column) -> Column:
    """The same JSON with its numbers put in quotes, so that they are read as they are written.

    With escaped backslashes and quotes spelled as code points, the quotes that
    are left part the text into strings and what lies between them.
    """
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    between = rf"(?<=^|[\s:,\[])({NUMBER})(?=$|[\s,\]}}])"
    parts = F.transform(F.split(plain, '"', -1), lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, between, '"$1"')).otherwise(part))
    return F.array_join(parts, '"')


def with_parsed(df: DataFrame, text: Column, name: str = "doc") -> DataFrame:
    """Add column ``name``: ``text`` parsed as strict JSON into a variant, NULL when invalid.

    The document is the first element of the column's value, so that paths into
    it begin with ROOT.  The parser ignores whatever follows a complete
    document; therefore the text is parsed within an array that ends in a
    marker, and counts only if the marker is the second and last element: text
    after the document, or a second document, makes it invalid.

    The parse sits under a one-element ``explode``.  Catalyst cannot push a
    filter on the parsed value below a generator, so later predicates and
    projections all read this one column instead of each repeating the parse.

    A number is read as it is written (``25.00``, ``1e5``).  In documents that
    need care for this, all numbers count as strings, also within an object or
    array that is read as a whole.
    """
    exact = F.when(text.rlike(RESPELLED), _numbers_as_text(text)).otherwise(text)
    wrapped = F.array(F.try_parse_json(F.concat(F.lit("["), exact, F.lit(f',"{END}"]'))))
    whole = F.transform(wrapped, lambda w: F.when((text_at(w, 1) == END) & at(w, 2).isNull(), w))
    return df.select("*", F.explode(whole).alias(name))
