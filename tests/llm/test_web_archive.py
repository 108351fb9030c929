"""Web archives: what is written is read back, and captures come merged in order."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from tillflow.llm import web_archive
from tillflow.llm.queries import archive_pages
from tillflow.llm.web_archive import LoserTree, index_archives, read_records, write_archives

LONG = "ä" * 60  # 120 bytes
TRICKY = "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 4
PAGES = [
    (5, "https://b.example.org/x?q=1#top", LONG),
    (3, "https://A.example.org/x", LONG),
    (4, None, LONG),
    (9, "no url", "short"),
    (8, "https://example.org/", "short"),
    (1, "https://example.org/\r\nWARC-Type: revisit", TRICKY),
    (2, "https://example.org/", None),
    (7, "https://example.org/", ""),
    (6, "https://example.org/", TRICKY),
]


def test_pages_come_back_with_repeats_as_revisits(spark, scratch):
    rows = [(*page, "mine", 1) for page in PAGES]
    spark.createDataFrame(rows, "page_id long, url string, html string, digest string, first int").repartition(4).write.parquet(f"{scratch}/pages.parquet")
    got = {r["page_id"]: tuple(r)[1:5] for r in archive_pages(spark, scratch).collect()}
    first = {5: 3, 4: 3, 6: 1}
    assert got == {
        id: (len(p := (html or "").encode()), hashlib.sha256(p).hexdigest(), "revisit" if id in first else "response", first.get(id))
        for id, _, html in PAGES
    }


def test_empty_table_and_rows_without_id(spark, scratch):
    pages = spark.createDataFrame([(None, "u", LONG), (2, "u", LONG), (2, "u", LONG), (None, "u", "x" * 200)], "page_id int, url string, html string")
    write_archives(pages, f"{scratch}/some")
    got = sorted((str(r["id"]), r["record_type"], str(r["refers_to"])) for r in index_archives(spark, f"{scratch}/some").collect())
    assert got == [("2", "response", "None"), ("2", "response", "None"), ("None", "response", "None"), ("None", "revisit", "2")]
    write_archives(pages.limit(0), f"{scratch}/none")
    assert index_archives(spark, f"{scratch}/none").count() == 0


def test_histories_are_in_order_and_records_can_be_read_at_their_place(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "RANGE_CAPTURES", 50)
    rng = random.Random(3)
    rows = [(i, f"http://{rng.choice('abc')}.net/{rng.randrange(9)}", f"text {i} " * 20, dt.datetime(2026, 1, 1 + rng.randrange(20))) for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, at timestamp").repartition(6)
    write_archives(pages, f"{scratch}/a", time=F.col("at"))
    index = index_archives(spark, f"{scratch}/a").select("*", F.input_file_name().alias("file")).collect()
    assert len({r["file"] for r in index}) > 2
    index.sort(key=lambda r: r["file"])  # the table's files follow each other; rows within them stay as stored
    order = [(r["url_key"], r["time"], r["id"]) for r in index]
    assert order == sorted(order) and sorted(int(r["id"]) for r in index) == list(range(300))
    assert order[0][0].startswith("net,a)/") and {r["time"] for r in index} == {f"{row[3]:%Y-%m-%dT%H:%M:%SZ}" for row in rows}
    some = index[17]
    with open(some["archive"].removeprefix("file:"), "rb") as file:
        file.seek(some["offset"])
        (record,) = read_records(file.read(some["length"]))
    assert bytes(record[-1]).decode() == rows[int(some["id"])][2]


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for count in (0, 1, 2, 3, 7, 16):
        runs = [sorted((rng.randrange(50), i, j) for j in range(rng.randrange(12))) for i in range(count)]
        assert list(LoserTree([iter(run) for run in runs])) == sorted(row for run in runs for row in run)
