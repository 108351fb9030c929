"""Reports on loyalty members' purchases.

Their input, ``purchases``, has a row per valid delivery with its party_id,
businessdaydate and tender_total, all as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.text import iso_date, money
from tillflow.operators.ranks import rows_below
from tillflow.plans.reports import MONEY_TYPE
from tillflow.session import run_folder

SCORES = {"last_business_day": "recency_score", "transactions": "frequency_score", "spend": "spend_score"}


def member_value_scores(purchases: DataFrame) -> DataFrame:
    """Each party's latest business day, number of purchases and spend, and how these rank among all parties.

    Scores run from 1 to 5, the best fifth: one more than the whole fifths of
    all parties that have a smaller value.  Equal values get equal scores, and
    no readable business day ranks below every day.  Purchases without a
    party_id are left out.
    """
    spark, folder = purchases.sparkSession, run_folder(purchases.sparkSession, "member-values")
    members = (
        purchases.where("party_id <> ''")
        .groupBy("party_id")
        .agg(
            F.max(iso_date("businessdaydate")).alias("last_business_day"),
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum(money("tender_total")), F.lit(0)).cast(MONEY_TYPE).alias("spend"),
        )
    )
    members.write.parquet(folder)
    scored = members = spark.read.parquet(folder)
    parties = members.count()
    for value, score in SCORES.items():
        ranks = rows_below(members, value).select(F.col(value).alias("_value"), (1 + F.floor(5 * F.col("below") / F.lit(parties))).cast("int").alias(score))
        scored = scored.join(ranks, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")
    return scored.select("party_id", *SCORES, *SCORES.values())


def member_retention_cohorts(purchases: DataFrame) -> DataFrame:
    """How many of each week's new members buy again in later weeks, and what they spend then.

    Weeks begin on Monday; a member belongs to the week of their first business
    day.  Purchases without a party_id or a readable business day are left out,
    and weeks in which nobody of a cohort bought have no row.  Purchases are
    summed per member and week first, so only a member's weeks are compared.
    """
    day = iso_date("businessdaydate")
    weekly = (
        purchases.where("party_id <> ''")
        .select("party_id", F.date_sub(day, F.weekday(day)).alias("week"), money("tender_total").alias("amount"))
        .where("week is not null")
        .groupBy("party_id", "week")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    )
    cohorts = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("party_id")))
    bought = cohorts.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("amount").cast(MONEY_TYPE).alias("spend")
    )
    members = F.max("active").over(Window.partitionBy("cohort_week"))  # all of them buy in the first week
    return bought.withColumn("members", members).select(
        "cohort_week", "weeks_later", "members", "active", (F.col("active") / F.col("members")).alias("retention"), "spend"
    )


def tier_change_effect(timeline: DataFrame, purchases: DataFrame, messages: DataFrame, days: int = 7) -> DataFrame:
    """Members' purchases and spend in the ``days`` before and after they changed from one tier to another.

    ``timeline`` has the periods of ``member_tier_timeline`` by loyalty_acct_id,
    and ``purchases`` a loyalty_acct_id, publish_time and tender_total.  Changes
    nearer than that to the first or last publish_time of ``messages`` are left
    out, as part of their time is unknown.  Purchases meet only changes of
    the same account in neighbouring stretches of that many days.
    """
    span = days * 86_400_000_000
    at = F.unix_micros("publish_time")
    first, last = (messages.select(edge(at)).scalar() for edge in (F.min, F.max))
    changes = (
        timeline.where("previous_tier is not null")
        .withColumn("changed", F.unix_micros("valid_from"))
        .where((F.col("changed") >= first + span) & (F.col("changed") <= last - span))
        .withColumn("stretch", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda i: F.floor(F.col("changed") / span) + i)))
    )
    bought = purchases.where("loyalty_acct_id <> ''").select(
        "loyalty_acct_id", F.floor(at / span).alias("stretch"), at.alias("at"), money("tender_total").alias("amount")
    )
    before = (F.col("at") < F.col("changed")) & (F.col("at") >= F.col("changed") - span)
    after = (F.col("at") >= F.col("changed")) & (F.col("at") < F.col("changed") + span)
    sides = {"before": before, "after": after}
    effects = changes.join(bought, ["loyalty_acct_id", "stretch"], "left").groupBy("loyalty_acct_id", "changed", "previous_tier", "tier").agg(
        *[F.count_if(side).alias(f"purchases_{name}") for name, side in sides.items()],
        *[F.sum(F.when(side, F.col("amount"))).alias(f"spend_{name}") for name, side in sides.items()],
    )
    return effects.groupBy("previous_tier", "tier").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("loyalty_acct_id").alias("members"),
        *[F.sum(f"purchases_{name}").alias(f"purchases_{name}") for name in sides],
        *[F.coalesce(F.sum(f"spend_{name}"), F.lit(0)).cast(MONEY_TYPE).alias(f"spend_{name}") for name in sides],
    )
