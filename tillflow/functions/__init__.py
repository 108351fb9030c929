"""Column expressions shared by the operators: JSON paths, text, money and times."""

from tillflow.functions.json import at, is_object, json_path, present, text_at, variant_text, with_parsed
from tillflow.functions.keys import answer_key, lookup_key
from tillflow.functions.text import MONEY_PATTERN, millis, money, now_column, utc_date, utf8_text

__all__ = [
    "answer_key",
    "lookup_key",
    "MONEY_PATTERN",
    "at",
    "is_object",
    "json_path",
    "millis",
    "money",
    "now_column",
    "present",
    "text_at",
    "utc_date",
    "utf8_text",
    "variant_text",
    "with_parsed",
]
