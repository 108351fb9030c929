"""An inventory of the fields that the tills' documents contain."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json import with_parsed
from tillflow.functions.text import utc_date, utf8_text

HELD = 100_000  # counts that a task keeps before it passes them on

INVENTORY = "path string, type string, publish_day date, documents long, occurrences long"
TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def values_of(document: object) -> Counter[tuple[str, str]]:
    """How often each path and type occurs in a document; ``[]`` stands for any element of an array."""
    found: Counter[tuple[str, str]] = Counter()
    open_ = [("$", document)]
    while open_:
        path, value = open_.pop()
        found[path, TYPES.get(type(value), "number")] += 1
        if isinstance(value, dict):
            # Half a surrogate pair has no UTF-8 form; it is written as a question mark.
            open_ += [(f"{path}.{key if key.isascii() else key.encode('utf-8', 'replace').decode()}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            open_ += [(f"{path}[]", inner) for inner in value]
    return found


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts per path, type and day of a task's documents, so that few rows are shuffled."""
    documents: Counter[tuple] = Counter()
    occurrences: Counter[tuple] = Counter()

    def counted() -> pd.DataFrame:
        rows = [(*key, number, occurrences[key]) for key, number in documents.items()]
        documents.clear()
        occurrences.clear()
        return pd.DataFrame(rows, columns=[column.split()[0] for column in INVENTORY.split(", ")])

    for batch in batches:
        for text, day in zip(batch["text"], batch["publish_day"]):
            for (path, kind), number in values_of(json.loads(text)).items():
                documents[path, kind, day] += 1
                occurrences[path, kind, day] += number
            if len(documents) > HELD:
                yield counted()
    yield counted()


def document_layout_inventory(messages: DataFrame) -> DataFrame:
    """Every JSON path of deduplicated messages by value type and UTC publish day.

    documents counts the messages that have such a value, occurrences the
    values.  Payloads that are not strict JSON are left out.  SQL functions open
    one level of a document at a time, so documents of any depth are walked in
    Python, each in one go; the strict parse before it stays in the JVM.
    """
    texts = messages.select(utf8_text("payload").alias("text"), utc_date("publish_time").alias("publish_day"))
    parsed = with_parsed(texts, F.col("text")).where("doc is not null").select("text", "publish_day")
    return (
        parsed.mapInPandas(_count, INVENTORY)
        .groupBy("path", "type", "publish_day")
        .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
    )
