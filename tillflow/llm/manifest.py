"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every record.

Nodes are labelled with the interval of leaf ranks they cover.  A node's
ancestors are the nodes whose intervals contain its own, and its siblings are
what its parent covers besides it, so proofs come from joins on intervals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import run_folder

ARITY = 16  # nodes under a parent


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(columns: Sequence[str], changed: dict[str, Column] | None = None) -> Column:
    """The digest of a record: of each column its UTF-8 length, ``:`` and its text, or ``-`` for NULL.

    ``changed`` gives other values for some columns.
    """
    values = [(changed or {}).get(name, F.col(name)).cast("string") for name in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def _bucket(level: int) -> Column:
    """Where the interval begins that a node of ``level`` covers around this one."""
    return F.col("low") - F.col("low") % F.lit(ARITY**level)


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def ranked(rows: DataFrame, part: str, order: Sequence[str], folder: str) -> DataFrame:
    """Add ``low``, each row's rank from 0 within its ``part`` by ``order``, and ``size``, the rows of that part.

    The rows are sorted across the cluster and stored.  A row's rank is its
    place among the rows of its part in one task, plus their number in earlier
    tasks, so a part of any size is ranked by many tasks.
    """
    place = F.monotonically_increasing_id()  # the task's number above the lowest 33 bits, the row's below
    sorted_ = rows.repartitionByRange(part, *order).sortWithinPartitions(part, *order).withColumn("place", place)
    sorted_ = _stored(sorted_, f"{folder}/sorted").withColumn("task", F.shiftright("place", 33))
    runs = sorted_.groupBy(part, "task").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(part)
    runs = runs.select(
        part,
        "task",
        (F.sum("rows").over(whole.orderBy("task")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("size"),
    )
    return sorted_.join(runs, [part, "task"]).withColumn("low", F.col("place") + F.col("shift")).drop("task", "place", "shift")


def build_levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes of every part's tree, level by level from the leaves (part, low, size, digest) up.

    A node covers the leaf ranks from ``low`` up to ``high``, excluded; above
    the leaves it has its children as ``members``.  A part stops growing at the
    level where one node covers it.
    """
    child = F.struct("low", "high", "digest")
    levels = [leaves.withColumn("high", F.col("low") + 1)]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while ARITY ** (len(levels) - 1) < largest:
        parents = (
            levels[-1]
            .where("high - low < size")
            .groupBy("part", _bucket(len(levels)).alias("bucket"))
            .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.first("size").alias("size"), F.array_sort(F.collect_list(child)).alias("members"))
            .withColumn("digest", digest(F.array_join("members.digest", "")))
        )
        levels.append(_stored(parents.drop("bucket"), f"{folder}/level-{len(levels)}"))
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """part and digest of the node that covers each part as a whole."""
    return reduce(DataFrame.union, [nodes.where("high - low = size").select("part", "digest") for nodes in levels])


def attach_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``path``: of each step up to the root, the siblings' digests to the left and to the right.

    ``above`` has the path of each part's top node (part, path) and whatever
    else its leaves are to get.  Going down, the nodes of a level meet their
    parents in buckets as wide as a parent, and a parent's members outside a
    node's own interval are its siblings.
    """
    given = [name for name in above.columns if name not in ("part", "path")]
    left = F.filter("around", lambda m: m.high <= F.col("low"))
    right = F.filter("around", lambda m: m.low >= F.col("high"))
    step = F.struct(F.array_join(left.digest, "").alias("left"), F.array_join(right.digest, "").alias("right"))
    known = None
    for level in reversed(range(len(levels))):
        nodes, parents = levels[level], known
        known = nodes.where("high - low = size").join(above, "part")
        if parents is not None:
            bucket = _bucket(level + 1).alias("bucket")
            parents = parents.select("part", bucket, F.col("low").alias("from"), F.col("high").alias("to"), F.col("members").alias("around"), F.col("path").alias("onward"), *given)
            inside = nodes.where("high - low < size").select("*", bucket).join(parents, ["part", "bucket"]).where("from <= low and high <= to")
            known = known.unionByName(inside.withColumn("path", F.concat(F.array(step), "onward")).select(*known.columns))
    return known


def fold(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf's digest leads to along its path; another root than the dataset's shows a changed record."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda inner, step: digest(F.concat(step.left, inner, step.right)))


def proof_text(path: str | Column = "path") -> Column:
    """All digests of a path, from the leaf's siblings up, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), "")


def build_manifest(documents: DataFrame, leaf: Column, id: str = "doc_id", part: str = "source", **extra: Column) -> DataFrame:
    """One row per record with its proof: id, leaf, subroot (its part's digest), root and path.

    ``leaf`` is the record's digest (see ``leaf_digest``).  In each part the
    leaves stand in order of their ids, and the parts in bytewise order of
    their names; NULL comes first in both.  Every ARITY neighbours have a
    parent, the last run may be shorter, until one node remains.  Records with
    the same id stand in order of their leaves.  An empty table gives no row.
    ``extra`` columns are computed where the records are read, and kept.

    A record's text is read once and never shuffled.  No part, level or set of
    siblings is held by one task: parents hold ARITY members each.
    """
    folder = run_folder(documents.sparkSession, "manifest")
    name = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))  # keeps the order, NULL first
    rows = documents.select(name.alias("part"), F.col(id).alias("id"), leaf.alias("digest"), *[c.alias(n) for n, c in extra.items()])
    levels = build_levels(ranked(rows, "part", ["id", "digest"], f"{folder}/leaves"), f"{folder}/parts")

    subroots = _stored(tops(levels), f"{folder}/subroots").select(F.lit("").alias("part"), F.col("part").alias("name"), "digest")
    upper = build_levels(ranked(subroots, "part", ["name"], f"{folder}/names"), f"{folder}/upper")
    start = tops(upper).select("part", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.col("digest").alias("root"))
    above = attach_paths(upper, start).select(F.col("name").alias("part"), F.col("digest").alias("subroot"), "path", "root")
    above = _stored(above, f"{folder}/above")

    return attach_paths(levels, above).select(F.col("id").alias(id), F.col("digest").alias("leaf"), "subroot", "root", "path", *extra)
