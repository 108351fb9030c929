"""Web captures as WARC archives, and a merged index of each URL's captures in order of time.

Every archive is indexed as a run, sorted by URL key and time.  The runs are
dealt to key ranges, and in each range a tree of losers merges them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import unquote_plus

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.url_rules import host_and_path
from tillflow.session import run_folder

ARCHIVE_BYTES = 16 << 20  # of payload in an archive file, about
RANGE_CAPTURES = 100_000  # merged by a task, about
SHORTEST_REVISIT = 100  # bytes; shorter payloads are always stored
BREAK = "\r\n"
VERSION = "WARC/1.1"


def url_key(url: Column) -> Column:
    """A URL's sort key: its host from the top-level domain down, then path and query, as ``org,example)/a?b``."""
    host, path = host_and_path(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*(\?[^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path, query)


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _field(name: str, value: Column) -> Column:
    """A header line, left out for NULL; line breaks in a value are escaped."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)), F.lit(""))


def _record_name(id: Column) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.url_encode(id.cast("string")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html", time: Column | None = None) -> None:
    """Write one WARC record per row to archive files in the new ``folder``.

    Of rows with equal payloads of SHORTEST_REVISIT bytes or more, the one with
    the smallest id is a response that holds the payload; the others revisit
    it and hold only its length and digest.  Rows that repeat the smallest id
    with the same payload, and shorter payloads, are all responses.  A NULL
    payload is empty.  A row without an id gets a record without a name; it
    revisits an equal payload, or is a response if none of its equals has an id.
    ``time`` is when the page was captured, by default now.

    Spark's text writer ends each row with what ends a WARC record, so archives
    can be written to any storage it knows, and tasks can be repeated.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    time = F.current_timestamp() if time is None else F.coalesce(time, F.current_timestamp())
    captures = pages.select(
        F.col(id).alias("id"),
        F.col(url).cast("string").alias("url"),
        F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
        F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).alias("bytes"),
        payload.alias("payload"),
    )
    # Only digests that occur again are looked up, so that unique payloads need no partner.
    again = captures.where(F.col("bytes") >= SHORTEST_REVISIT).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("captures"))
    again = _stored(again.where("captures > 1").drop("captures"), run_folder(pages.sparkSession, "repeated-payloads"))

    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"), _field("Content-Length", F.col("bytes")), F.lit(BREAK))
    held = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    header = F.concat(
        F.lit(VERSION + BREAK),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_name(F.col("id"))),
        _field("WARC-Date", F.col("time")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Refers-To", F.when(revisit, _record_name(F.col("first")))),
        _field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(answer) + F.octet_length(held)),
        F.lit(BREAK),
    )
    records = captures.join(again, "digest", "left").select(F.concat(F.concat(header, answer).cast("binary"), held).cast("string").alias("value"))
    mean = captures.agg(F.avg("bytes")).first()[0] or 0
    records.write.option("lineSep", 2 * BREAK).option("maxRecordsPerFile", int(ARCHIVE_BYTES / (mean + 500)) + 1).text(folder)


HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")


def read_headers(data: memoryview | bytes, at: int) -> tuple[dict[str, str], int]:
    """The header fields (names in lower case) from the line after ``at`` on, and where they end."""
    at = bytes(data[at : at + 100]).index(b"\r\n") + at + 2
    fields = {}
    while found := HEADER.match(data, at):
        fields[found[1].decode().lower()] = found[2].decode("utf-8", "replace")
        at = found.end()
    return fields, at + 2


def read_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], dict[str, str], memoryview]]:
    """The records of an archive: where each begins and ends, its fields, the HTTP answer's fields and its payload."""
    at, view = 0, memoryview(data)
    while at < len(data):
        fields, start = read_headers(data, at)
        end = start + int(fields["content-length"])
        answer, payload = read_headers(data, start)
        yield at, end, fields, answer, view[payload:end]
        at = end + 4


def _id_of(name: str | None) -> str | None:
    return unquote_plus(name.removeprefix("<urn:capture:").removesuffix(">")) if name else None


CAPTURE = "archive string, offset long, length long, id string, url string, time string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def _list_archives(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each archive's captures; the digest of a payload that is there is computed anew."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = []
            for at, end, fields, answer, payload in read_records(content):
                revisit = fields["warc-type"] == "revisit"
                digest = fields["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
                size = int(answer["content-length"]) if revisit else len(payload)
                name, first = _id_of(fields.get("warc-record-id")), _id_of(fields.get("warc-refers-to"))
                rows.append((path, at, end - at, name, fields.get("warc-target-uri"), fields["warc-date"], fields["warc-type"], first, size, digest))
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in CAPTURE.split(", ")])


class LoserTree:
    """Merges sorted iterators: each inner node keeps the loser of its match, so a new row replays one path only."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)  # at 0 the winner
        for run in range(len(runs)):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        """Whether run ``a`` goes before ``b``; ended runs go last, and before any has played, -1 goes first."""
        if a < 0 or b < 0:
            return a < b
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and self.heads[a] is not None
        return self.heads[a] < self.heads[b]

    def _play(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            if self._before(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (row := self.heads[winner := self.losers[0]]) is not None:
            yield row
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


ORDER = ("url_key", "time", "id")


def _merge_runs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge a key range's runs; wherever the rows that come in cease to ascend, a new run begins."""
    held = list(batches)
    if not held:
        return
    rows = pd.concat(held, ignore_index=True)
    keys = list(zip(*(rows[name].fillna("") for name in ORDER), range(len(rows))))
    breaks = [i for i in range(1, len(keys)) if keys[i] < keys[i - 1]]
    merged = LoserTree([iter(keys[a:b]) for a, b in zip([0, *breaks], [*breaks, len(keys)])])
    yield rows.take([key[-1] for key in merged])


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of ``folder``, each URL's in order of time.

    Returns url_key, time, id, url, record_type (``response`` or ``revisit``),
    refers_to (the id of the response that a revisit repeats), payload_bytes and
    payload_digest (both of the whole payload, also for a revisit), and where the
    record lies: archive, offset, length.  The table is stored in order of URL
    key, time and id as text, so that a URL's history can be read on its own.
    """
    index = run_folder(spark, "capture-index")
    captures = spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(_list_archives, CAPTURE)
    runs = _stored(captures.withColumn("url_key", url_key(F.col("url"))).sortWithinPartitions(*ORDER), f"{index}/runs")
    ranges = runs.count() // RANGE_CAPTURES + 1
    return _stored(runs.repartitionByRange(ranges, *ORDER).mapInPandas(_merge_runs, runs.schema), f"{index}/merged")
