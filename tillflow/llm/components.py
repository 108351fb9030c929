"""Connected components by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import run_folder


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours to the smallest node among them and their centre.

    The large star ties each centre's larger neighbours, the small star its
    smaller ones and the centre itself.  A centre's smallest neighbour comes
    from an aggregate, so a node with very many links is never held whole.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to"))
    tied = both.join(smallest, "a")
    if large:
        return tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
    ends: Column = F.explode(F.array("a", "b"))
    return tied.select(ends.alias("end"), "to").where(F.col("end") > F.col("to")).select(F.col("end").alias("a"), F.col("to").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` but the smallest ones.

    ``links`` has two columns of comparable nodes; their order, loops, repeats
    and NULLs do not matter.  Each round is written to the shared folder, so a
    lost executor costs no earlier round.  The rounds end when the edges, which
    by then tie every node to its component's smallest, no longer change.
    """
    spark, (left, right) = links.sparkSession, links.columns
    edges = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where(F.col(left) != F.col(right)).distinct()
    folder, before, turn = run_folder(spark, "components"), None, 0
    while True:
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, turn = state, turn + 1
        edges = _star(_star(edges, large=True), large=False)
