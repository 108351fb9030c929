"""Typed tables for analysts and bookkeepers, built from event history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.text import iso_date, money, number
from tillflow.plans.reports import MONEY_TYPE
from tillflow.session import run_folder
from tillflow.sinks.tables import open_table, replace_rows

# ---------------------------------------------------------------- fact and dimension tables

FACTS, UNREADABLE = "sale_line_facts", "unreadable_sale_lines"
DIMENSIONS = {
    "stores": ["retailstoreid"],
    "tills": ["retailstoreid", "workstationid"],
    "operators": ["operatorname"],
    "tender_types": ["tender_type"],
}
_SALE = ["barcode", "retailstoreid", "workstationid", "operatorname", "tender_type"]


def typed_sale_lines(events: DataFrame) -> DataFrame:
    """One row per sale line: its date and numbers as ``typed``, beside the texts they were read from.

    A text that is no date or number, or too large for its column, gives NULL.
    """
    lines = events.select(*_SALE, "businessdaydate", F.posexplode("line_items").alias("line_index", "line"))
    typed = F.struct(
        iso_date("businessdaydate").alias("business_day"),
        number("line.quantity", 18, 3).alias("quantity"),
        number("line.unit_list_price", 18, 2).alias("list_price"),
        number("line.regular_sales_unit_price", 18, 2).alias("unit_price"),
        number("line.extended_discount_amount", 18, 2).alias("net_amount"),
    )
    return lines.withColumn("typed", typed)


def _put(rows: DataFrame, table: str) -> None:
    """Make a catalog table of these rows, or put them in the place of its present ones."""
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        replace_rows(table, open_table(spark, table), rows)
    else:
        rows.write.saveAsTable(table)


def build_sales_warehouse(events: DataFrame, database: str) -> None:
    """Build the fact table, its four dimension tables and the quarantine in a catalog database.

    A sale line is a fact if its business day and its four numbers are readable;
    all others go to the quarantine with their texts as they were.  Each table
    is replaced at once, and a run that failed is simply repeated.
    """
    spark = events.sparkSession
    folder = run_folder(spark, "typed-sale-lines")
    typed_sale_lines(events).write.parquet(folder)
    lines = spark.read.parquet(folder)
    values = lines.schema["typed"].dataType.names
    readable = F.forall(F.array(*[F.col(f"typed.{name}").isNotNull() for name in values]), lambda found: found)
    facts = lines.where(readable).select(
        "typed.business_day", *_SALE, "line_index", "line.item_type", *[f"typed.{name}" for name in values[1:]]
    )
    _put(facts, f"{database}.{FACTS}")
    _put(lines.where(~readable).select(*_SALE, "businessdaydate", "line_index", "line.*"), f"{database}.{UNREADABLE}")
    for name, columns in DIMENSIONS.items():
        _put(spark.table(f"{database}.{FACTS}").select(*columns).distinct(), f"{database}.{name}")


# ---------------------------------------------------------------- revenue


_LEVELS = ("store_day", "day", "store", "company")  # by what is summed over: nothing, stores, days, both


def company_revenue_statement(events: DataFrame) -> DataFrame:
    """Revenue per store and day, per day, per store and overall, from the event rows of all feeds.

    Rows with the same barcode, neither NULL nor '', that are equal in all but
    processedTime are one sale.  They are compared by a digest, so that sale
    lines are not shuffled.  Unreadable amounts are left out of the sums, and
    their sales counted.  Without any events there is no row.
    """
    amounts = {"tender_total": "tender_total", "discount_total": "transaction_discount_amount", "tax_total": "taxtotal"}
    texts = F.to_json(F.struct(*[name for name in events.columns if name != "processedTime"]))
    sales = events.select(
        "businessdaydate",
        "retailstoreid",
        F.coalesce(F.col("barcode") != "", F.lit(False)).alias("_once"),
        F.sha2(texts, 256).alias("_sale"),
        *[money(text).alias(name) for name, text in amounts.items()],
    )
    # Equal rows are counted together; they are one sale, or as many as there are rows.
    counted = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_rows"))
    times = F.when(F.col("_once"), 1).otherwise(F.col("_rows")).cast("bigint")
    unreadable = F.greatest(*[F.col(name).isNull() for name in amounts])
    store_days = counted.groupBy("businessdaydate", "retailstoreid").agg(
        F.sum(times).alias("sales"),
        *[F.coalesce(F.sum(F.col(name) * times), F.lit(0)).cast(MONEY_TYPE).alias(name) for name in amounts],
        F.sum(F.when(unreadable, times).otherwise(0)).alias("unreadable_sales"),
    )
    measures = ["sales", *amounts, "unreadable_sales"]
    level = F.element_at(F.array(*map(F.lit, _LEVELS)), (F.grouping_id() + 1).cast("int")).alias("level")
    summed = store_days.cube("businessdaydate", "retailstoreid").agg(
        level, *[F.sum(name).cast(store_days.schema[name].dataType).alias(name) for name in measures]
    )
    return summed.select("level", "businessdaydate", "retailstoreid", *measures)
