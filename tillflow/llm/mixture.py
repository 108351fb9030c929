"""Draw a training mixture whose sources meet target weights, level by level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import run_folder

CELL_BITS = 12  # a leaf's order is summed in 2**12 cells, so no task orders a whole leaf


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    """The target weight of a node by its name; 1 for names without one."""
    named = [F.when(F.col(level) == name, F.lit(float(weight))) for name, weight in weights.items()]
    return F.coalesce(*named, F.lit(1.0))


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: Column
) -> DataFrame:
    """Hand ``budget`` tokens down the tree of ``levels``.

    ``leaves`` has the level columns and ``capacity``, the tokens a leaf can
    give.  Siblings share their parent's budget by weight.  What a node cannot
    fill goes to its siblings; only what all of them together cannot fill is
    shared out one level higher.

    With siblings ordered by capacity per weight, the common level that fills
    the budget is the highest of (budget - capacities before) / (weights from
    here on), which two running sums give.
    """
    leaves = leaves.select(*levels, "capacity")
    shares = None
    for depth, level in enumerate(levels):
        parents, path = list(levels[:depth]), list(levels[: depth + 1])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(level, weights.get(level, {})))
        nodes = nodes.join(shares, parents) if parents else nodes.withColumn("budget", budget)
        siblings = Window.partitionBy(*parents)
        ranked = siblings.orderBy(F.coalesce(F.try_divide("capacity", "weight"), F.lit(float("inf"))), level)
        before = F.coalesce(F.sum("capacity").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        onward = F.sum("weight").over(ranked.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("fill", F.try_divide(F.col("budget") - before, onward))
        filled = F.coalesce(F.max("fill").over(siblings), F.lit(0.0)) * F.col("weight")
        shares = nodes.select(*path, F.least(F.col("capacity").cast("double"), filled).alias("budget"))
    return shares


def draw_mixture(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    tokens: Column,
    budget_share: float = 0.7,
    max_epochs: int = 1,
    seed: int = 0,
    id: str = "doc_id",
) -> DataFrame:
    """How often each document enters the mixture.

    ``levels`` names the levels of the source tree from the top, each with the
    column that places a document; NULL is a node called ``unknown``.
    ``weights`` holds target weights by level and node name.  The mixture has
    ``budget_share`` times the corpus's tokens, each leaf's part found by
    ``leaf_budgets``; no document is drawn more than ``max_epochs`` times.

    A leaf gives whole epochs first, then the start of one more epoch, in seeded
    order, that ends nearest to its budget: the document that crosses the budget
    is drawn if that misses it by less than stopping before.  Documents that
    would miss it by more than drawing nothing does are passed over.  NULL
    ``tokens`` count as 0.
    Ids must be unique; rows that repeat an id are ordered by their tokens.

    Returns id, the level columns, n_tokens, leaf_budget and copies (0 for a
    document left out): one row per document.
    """
    names = list(levels)
    placed = documents.select(
        F.col(id).alias("_id"),
        *[F.coalesce(c.cast("string"), F.lit("unknown")).alias(name) for name, c in levels.items()],
        F.coalesce(tokens, F.lit(0)).cast("long").alias("n_tokens"),
    )
    leaves = placed.groupBy(*names).agg(F.sum("n_tokens").alias("size"))
    budget = F.sum(F.col("capacity")).over(Window.partitionBy()) * F.lit(budget_share / max_epochs)
    capacities = leaves.select(*names, (F.col("size") * max_epochs).alias("capacity"))
    budgets = (
        leaves.join(leaf_budgets(capacities, names, weights, budget), names)
        # A millionth of a token absorbs what floating-point sums are off by.
        .withColumn("leaf_budget", F.floor(F.col("budget") + 1e-6))
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide("leaf_budget", "size")), F.lit(0)))
        .select(*names, "leaf_budget", "epochs", (F.col("leaf_budget") - F.col("epochs") * F.col("size")).alias("rest"))
    )
    # Written once, the budgets are read as a small plain table instead of being worked out per use.
    folder = run_folder(documents.sparkSession, "mixture")
    budgets.write.parquet(folder)
    budgets = documents.sparkSession.read.parquet(folder)
    order = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("_id"))
    ordered = (
        placed.join(budgets, names)
        .withColumn("order", order)
        .withColumn("cell", F.shiftrightunsigned("order", 64 - CELL_BITS))
        .withColumn("drawable", F.col("n_tokens") < 2 * F.col("rest"))
        .withColumn("drawable_tokens", F.when(F.col("drawable"), F.col("n_tokens")).otherwise(0))
    )
    in_leaf = Window.partitionBy(*names).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        ordered.groupBy(*names, "cell")
        .agg(F.sum("drawable_tokens").alias("cell_tokens"))
        .select(*names, "cell", F.coalesce(F.sum("cell_tokens").over(in_leaf), F.lit(0)).alias("before"))
    )
    in_cell = Window.partitionBy(*names, "cell").orderBy("order", "_id", "n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum("drawable_tokens").over(in_cell)
    nearer = reached - F.col("rest") < F.col("rest") - (reached - F.col("n_tokens"))
    fits = F.col("drawable") & ((reached <= F.col("rest")) | nearer)
    return ordered.join(cells, [*names, "cell"]).select(
        F.col("_id").alias(id), *names, "n_tokens", "leaf_budget", (F.col("epochs") + fits.cast("long")).alias("copies")
    )
