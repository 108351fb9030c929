"""The continuous job: dedup across micro-batches, restarts, and a failure between writes."""

from __future__ import annotations

import datetime as dt
import os

import documents as docs
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillflow.schemas import EVENT_HISTORY
from tillflow.sinks.tables import read_table
from tillflow.sources.messages import message_stream

ARROW_MESSAGES = pa.schema(
    [
        ("message_id", pa.string()),
        ("publish_time", pa.timestamp("us", tz="UTC")),
        ("ordering_key", pa.string()),
        ("attributes", pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))),
        ("payload", pa.binary()),
    ]
)


def write_batch(folder: str, name: str, rows: list[tuple]) -> None:
    """Write envelope-like rows (message_id, seconds, attributes dict or None, payload) as one Parquet file."""
    records = []
    for message_id, seconds, attributes, payload in rows:
        if isinstance(payload, dict):
            payload = docs.encode(payload)
        records.append(
            {
                "message_id": message_id,
                "publish_time": (docs.BASE_TIME + dt.timedelta(seconds=seconds)).replace(tzinfo=dt.timezone.utc),
                "ordering_key": "00042",
                "attributes": None if attributes is None else [{"key": k, "value": v} for k, v in attributes.items()],
                "payload": payload,
            }
        )
    pq.write_table(pa.Table.from_pylist(records, schema=ARROW_MESSAGES), os.path.join(folder, name))


def with_barcode(code: str) -> dict:
    return docs.changed(lambda d: docs.request(d).__setitem__("BARCODE", code))


# Made-up deliveries; bad1 is a deliberately broken payload.
FIRST = [
    ("a1", 0, {"id": "tx-a"}, with_barcode("A")),
    ("a1", 0, {"id": "tx-a"}, with_barcode("A")),  # the same delivery read twice
    ("n1", 1, None, with_barcode("N")),
    ("bad1", 2, {"id": "tx-bad"}, b"{not json"),
]
SECOND = [
    ("a2", 30, {"id": "tx-a"}, with_barcode("A")),  # redelivered in a later batch
    ("n2", 31, None, with_barcode("N")),  # same payload without id: kept
    ("old", -10**7, {"id": "tx-old"}, with_barcode("OLD")),  # very old, unseen id
]


def barcodes(spark, config):
    rows = read_table(spark, config.targets.event_history, EVENT_HISTORY).collect()
    return sorted(r["barcode"] for r in rows)


def _drop_folder(root):
    day = root / "2026-03" / "2026-03-01" / "store-00042"
    day.mkdir(parents=True)
    body = docs.encode(docs.document())
    (day / "t1.json").write_bytes(body)
    (day / "t1 copy.json").write_bytes(body)
    (day / "t2.JSON").write_bytes(body)
    (day / "t3.json.tmp").write_bytes(body[:50])
    (day / "log.txt").write_bytes(b"uploaded")
    (day / "empty.json").write_bytes(b"")
    return day


def _sink(stream, out, checkpoint):
    query = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def test_message_stream_restart_neither_loses_nor_repeats(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    write_batch(str(source), "b1.parquet", FIRST)
    _sink(message_stream(spark, str(source)), out, checkpoint)
    assert spark.read.parquet(out).count() == len(FIRST)
    write_batch(str(source), "b2.parquet", SECOND)
    _sink(message_stream(spark, str(source)), out, checkpoint)
    _sink(message_stream(spark, str(source)), out, checkpoint)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == len(FIRST) + len(SECOND)
    assert sum(r["message_id"] == "a1" for r in rows) == 2  # exact repeats pass through


def test_stream_dedup_state_survives_restart(spark, tmp_path):
    from tillflow.operators.dedup import dedup_by_id_stream

    source = tmp_path / "in"
    source.mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    write_batch(str(source), "b1.parquet", FIRST)
    _sink(dedup_by_id_stream(message_stream(spark, str(source))).select("message_id", "id"), out, checkpoint)
    write_batch(str(source), "b2.parquet", SECOND)
    _sink(dedup_by_id_stream(message_stream(spark, str(source))).select("message_id", "id"), out, checkpoint)
    rows = sorted((r["message_id"], r["id"]) for r in spark.read.parquet(out).collect())
    assert rows == [("a1", "tx-a"), ("bad1", "tx-bad"), ("n1", None), ("n2", None), ("old", "tx-old")]


def test_event_time_stream_dedup_forgets_old_ids(spark, tmp_path):
    from tillflow.operators.dedup import dedup_by_event_time

    source = tmp_path / "in"
    source.mkdir()
    minute = 60
    write_batch(str(source), "b1.parquet", [("x0", 0, {"id": "x"}, b"{}")])
    write_batch(str(source), "b2.parquet", [("x1", 5 * minute, {"id": "x"}, b"{}"), ("y0", 40 * minute, {"id": "y"}, b"{}")])
    write_batch(str(source), "b3.parquet", [("x2", 45 * minute, {"id": "x"}, b"{}")])
    write_batch(str(source), "b4.parquet", [("x3", 50 * minute, {"id": "x"}, b"{}")])
    for i in range(1, 5):  # files are read in order of their times, which may be equal when written at once
        os.utime(source / f"b{i}.parquet", (i, i))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = dedup_by_event_time(message_stream(spark, str(source), max_files_per_trigger=1)).select("message_id")
    _sink(stream, out, checkpoint)
    got = sorted(r["message_id"] for r in spark.read.parquet(out).collect())
    # x1 repeats x0 within ten minutes.  A micro-batch runs under the watermark of the one
    # before it and evicts state after its rows, so x is still remembered in batch 3 (x2
    # dropped) and forgotten by batch 4 (x3 admitted).
    assert got == ["x0", "x3", "y0"]
