"""Reports on what the documents say beyond the history tables: voided money and departments bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json import text_at, variant_text
from tillflow.functions.text import money
from tillflow.operators.transactions import TRANSACTION, header_field, kept_line_items, valid
from tillflow.plans.reports import MONEY_TYPE
from tillflow.session import run_folder

_ITEM_ID = "struct<`-Type`: variant, `#text`: variant>"


def booked_amounts(routed: DataFrame) -> DataFrame:
    """Per valid delivery: its till, whether it was cancelled, and its sale lines' amounts and void flags.

    A flag is set when its text is exactly ``true``.  Unreadable amounts count as 0.
    """
    lines = F.transform(
        kept_line_items(line_keys=["-VoidFlag"]),
        lambda c: F.struct(
            F.coalesce(variant_text(c["-VoidFlag"]) == "true", F.lit(False)).alias("void"),
            F.coalesce(money(variant_text(c["Sale"]["ExtendedDiscountAmount"])), F.lit(0).cast(MONEY_TYPE)).alias("amount"),
        ),
    )
    return valid(routed).select(
        "message_id",
        header_field("retailstoreid").alias("retailstoreid"),
        header_field("workstationid").alias("workstationid"),
        F.coalesce(text_at("doc", *TRANSACTION, "-CancelFlag") == "true", F.lit(False)).alias("cancelled"),
        lines.alias("lines"),
    )


def _total(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast(MONEY_TYPE), lambda sum, line: (sum + line["amount"]).cast(MONEY_TYPE))


def voided_sales_audit(booked: DataFrame) -> DataFrame:
    """Per till, the money booked and the part that comes from voided lines or cancelled transactions.

    ``booked`` has the rows of ``booked_amounts``.  void_lines counts voided
    lines of cancelled transactions too; overstated_amount holds each line once.
    """
    void = F.filter("lines", lambda line: line["void"])
    measured = booked.select(
        "retailstoreid",
        "workstationid",
        "cancelled",
        F.size("lines").alias("sale"),
        F.size(void).alias("void"),
        _total(F.col("lines")).alias("booked"),
        F.when(F.col("cancelled"), _total(F.col("lines"))).otherwise(_total(void)).alias("overstated"),
    )
    return measured.groupBy("retailstoreid", "workstationid").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("cancelled").alias("cancelled"),
        F.sum("sale").alias("sale_lines"),
        F.sum("void").alias("void_lines"),
        F.sum("booked").cast(MONEY_TYPE).alias("booked_amount"),
        F.sum("overstated").cast(MONEY_TYPE).alias("overstated_amount"),
    )


def baskets(routed: DataFrame) -> DataFrame:
    """Per valid delivery, the distinct departments of its sale lines.

    A line names them in Sale.ItemID, a list of typed ids or a single one.
    """

    def departments(line: Column) -> Column:
        ids = line["Sale"]["ItemID"]
        listed = F.coalesce(
            F.try_variant_get(ids, "$", f"array<{_ITEM_ID}>"), F.array(F.try_variant_get(ids, "$", _ITEM_ID))
        )
        return F.transform(F.filter(listed, lambda i: variant_text(i["-Type"]) == "POSDepartment"), lambda i: variant_text(i["#text"]))

    named = F.flatten(F.transform(kept_line_items(sale_keys=["ItemID"]), departments))
    return valid(routed).select("message_id", F.array_distinct(F.filter(named, lambda d: d != "")).alias("departments"))


def department_affinity(baskets: DataFrame) -> DataFrame:
    """How much more often than chance two departments are in one basket (rows of ``baskets``).

    lift is the number of baskets with both over the number expected if
    departments were bought independently.  One aggregate counts each basket
    as a whole (no department), each department (paired with itself) and each
    pair.  Its result grows with the departments, not the baskets, and is
    stored, so the documents are read once.
    """
    spark, folder = baskets.sparkSession, run_folder(baskets.sparkSession, "department-counts")
    first = baskets.where(F.size("departments") > 0).select(
        "departments", F.explode(F.concat("departments", F.array(F.lit(None).cast("string")))).alias("a")
    )
    partners = F.when(F.col("a").isNull(), F.array("a")).otherwise(F.filter("departments", lambda b: b >= F.col("a")))
    first.select("a", F.explode(partners).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).write.parquet(folder)

    counts = spark.read.parquet(folder)
    alone = counts.where("a = b")
    total = counts.where("a is null").select("n").scalar()
    return (
        counts.where("a < b")
        .select(F.col("a").alias("department_a"), F.col("b").alias("department_b"), F.col("n").alias("baskets"))
        .join(alone.select(F.col("a").alias("department_a"), F.col("n").alias("baskets_a")), "department_a")
        .join(alone.select(F.col("a").alias("department_b"), F.col("n").alias("baskets_b")), "department_b")
        .select(
            "department_a",
            "department_b",
            "baskets",
            "baskets_a",
            "baskets_b",
            ((F.col("baskets") * total).cast("double") / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift"),
        )
    )
