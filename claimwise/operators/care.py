"""Members' care across providers: readmissions after inpatient stays, and the whole cost of each provider's panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.parse import money_total, safe_div, with_scalar

READMISSION_DAYS = 30


def inpatient_days(claims: DataFrame) -> DataFrame:
    """One row per member and day with inpatient claims: who billed first (by claim id) and what was paid.

    Bounds every member's rows by the calendar, however many claims one member has.
    """
    inpatient = claims.where("service_category = 'Inpatient'")
    return inpatient.groupBy("member_id", "service_date").agg(
        F.min_by("provider_id", "claim_id").alias("provider_id"), F.sum("paid_amount").alias("paid")
    )


def inpatient_readmissions(claims: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """How many of each provider's inpatient stays were followed by another within ``days``, at any provider.

    Claims on the same or the following day continue a stay; it belongs to the
    provider that billed first. Stays that ended less than ``days`` before the latest
    claim don't count yet, as a readmission may still come.
    """
    by_day = Window.partitionBy("member_id").orderBy("service_date")
    begins = F.coalesce(F.date_diff("service_date", F.lag("service_date").over(by_day)) > 1, F.lit(True))
    dated = inpatient_days(claims).withColumn("begins", begins).withColumn("stay", F.count_if("begins").over(by_day))
    stays = dated.groupBy("member_id", "stay").agg(
        F.min("service_date").alias("first_day"),
        F.max("service_date").alias("last_day"),
        F.min_by("provider_id", "service_date").alias("provider_id"),
        F.sum("paid").alias("paid"),
    )
    following = F.lead(F.struct("first_day", "paid")).over(Window.partitionBy("member_id").orderBy("stay"))
    stays = with_scalar(stays.withColumn("following", following), "latest", claims.agg(F.max("service_date")))
    complete = stays.where(F.date_diff("latest", "last_day") >= days)
    readmitted = F.coalesce(F.date_diff("following.first_day", "last_day") <= days, F.lit(False))
    return complete.withColumn("readmitted", readmitted).groupBy("provider_id").agg(
        F.count("*").alias("stays"),
        F.count_if("readmitted").alias("readmissions"),
        safe_div(F.count_if("readmitted"), F.count("*")).alias("readmission_rate"),
        F.coalesce(money_total(F.when(F.col("readmitted"), F.col("following.paid"))), F.lit(0.0)).alias("readmission_paid"),
    )


def provider_panel_costs(claims: DataFrame) -> DataFrame:
    """What the members of each provider's panel cost in a year, at the provider and elsewhere.

    A member belongs to the provider with most of their professional claims in the
    year (then the higher cost, then the smaller id); members without such claims
    form a panel without provider. Every member counts once a year.
    """
    visited = claims.withColumn("professional", F.coalesce(F.col("service_category") == "Professional", F.lit(False)))
    visited = visited.groupBy(F.year("service_date").alias("service_year"), "member_id", "provider_id").agg(
        F.count_if("professional").alias("visits"),
        F.sum(F.when(F.col("professional"), F.col("paid_amount"))).alias("visits_paid"),
        F.sum("paid_amount").alias("paid"),
    )
    choice = F.struct(-F.col("visits"), -F.col("visits_paid"), F.col("provider_id").alias("provider_id"), F.col("paid").alias("paid"))
    members = visited.groupBy("service_year", "member_id").agg(
        F.min(F.when(F.col("visits") > 0, choice)).alias("panel"), F.sum("paid").alias("paid")
    )
    outside = F.col("paid") - F.coalesce("panel.paid", F.lit(0))
    panels = members.select("service_year", "panel.provider_id", "paid", outside.alias("outside")).groupBy("service_year", "provider_id")
    return panels.agg(
        F.count("*").alias("members"),
        money_total("paid").alias("panel_paid"),
        money_total("outside").alias("outside_paid"),
        safe_div(F.sum("paid"), F.count("*")).alias("cost_per_member"),
        safe_div(F.sum("outside"), F.sum("paid")).alias("outside_share"),
    )
