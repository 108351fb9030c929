"""The manifest's digests and proofs against a plain recomputation."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import functions as F

from tillflow.llm.manifest import build_manifest, fold, leaf_digest
from tillflow.llm.queries import prove_documents

LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def levels_over(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, place):
    steps = []
    for level in levels[:-1]:
        first = place - place % 16
        steps.append(("".join(level[first:place]), "".join(level[place + 1 : first + 16])))
        place //= 16
    return steps


def plain(rows):
    """The expected rows, from records of doc_id, source, lang, n_chars, text."""
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = {s: sorted((row for row in rows if row[1] == s), key=lambda row: row[0]) for s in sources}
    trees = {s: levels_over([leaf(row) for row in parts[s]]) for s in sources}
    upper = levels_over([trees[s][-1][0] for s in sources])
    out = []
    for at, s in enumerate(sources):
        for place, row in enumerate(parts[s]):
            path = siblings(trees[s], place) + siblings(upper, at)
            changed = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            root = leaf((*row[:4], row[4].translate(LOWER))) if changed else leaf(row)
            for left, right in path:
                root = sha(left, root, right)
            out.append((row[0], leaf(row), trees[s][-1][0], upper[-1][0], sha(*[a + b for a, b in path]), root, root == upper[-1][0]))
    return sorted(out)


def test_proofs_equal_a_plain_recomputation(spark, scratch):
    def rows(count, source, first):
        return [(first + 7 * i, source, None if i % 3 else "en", i, [None, "", f"Text Ä {i}", "lower"][i % 4]) for i in range(count)]

    sources = [("big", 300), (None, 17), ("", 16), ("one", 1), *[(f"s{i}", i % 3 + 1) for i in range(20)], ("é", 2), ("Z", 33)]
    table = [row for at, (source, count) in enumerate(sources) for row in rows(count, source, at * 10_000 - 50)]
    frame = spark.createDataFrame([(*row, "mine", 0) for row in table], "doc_id long, source string, lang string, n_chars long, text string, leaf string, low int")
    frame.repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = sorted(map(tuple, prove_documents(spark, scratch).collect()))
    assert got == plain(table)
    assert {row[-1] for row in got} == {True, False}


def test_one_record_none_and_repeated_ones(spark):
    schema = "doc_id int, source string, text string"
    digest = leaf_digest(["doc_id", "text"])
    (single,) = build_manifest(spark.createDataFrame([(1, "a", "x")], schema), digest).collect()
    assert single["leaf"] == single["subroot"] == single["root"] == leaf((1, "x")) and single["path"] == []
    assert build_manifest(spark.createDataFrame([], schema), digest).count() == 0
    odd = spark.createDataFrame([(1, "a", "x")] * 40 + [(None, "a", None), (1, "a", "y")], schema)
    proven = build_manifest(odd, digest)
    assert proven.count() == 42 and proven.where(fold("leaf") == F.col("root")).count() == 42
