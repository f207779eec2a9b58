"""Claims completion: what a service month will finally cost, from how earlier months were paid out.

Payments arrive months after the service. The run-off triangle holds, for each
service month, the amount paid up to each lag; its development factors say by how
much the total grew from one lag to the next in the months old enough to show it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.parse import safe_div, with_scalar


def payments_by_lag(claims: DataFrame) -> DataFrame:
    """Amount paid per service month and lag (calendar months from service to payment).

    Claims without a paid month, or paid before their service month, are left out.
    The result is as small as the calendar squared, however many claims there are.
    """
    lag = (F.year("paid_month") - F.year("service_month")) * 12 + F.month("paid_month") - F.month("service_month")
    paid = claims.select("service_month", lag.alias("lag"), "paid_amount").where("lag >= 0")
    return paid.groupBy("service_month", "lag").agg(F.sum("paid_amount").alias("paid"))


def claims_completion(payments: DataFrame) -> DataFrame:
    """Known, estimated and eventual cost of every service month.

    ``payments`` comes from ``payments_by_lag``; it is read several times, so pass a
    saved copy. Only payments up to the end of the latest service month count as
    known. A month's estimate is its known cost times the development factors of
    all lags it has yet to reach. A factor is 1 where nothing was paid before.
    Months without claims have no row, but count in lags and ages.
    """
    dated = with_scalar(payments, "latest", payments.agg(F.max("service_month")))
    age = F.round(F.months_between("latest", "service_month")).cast("int")
    months = dated.groupBy("service_month", age.alias("age_months")).agg(F.sum("paid").alias("eventual"))

    reached = months.select("service_month", "age_months", F.explode(F.sequence(F.lit(0), "age_months")).alias("lag"))
    so_far = Window.partitionBy("service_month").orderBy("lag")
    triangle = reached.join(payments, ["service_month", "lag"], "left").select(
        "service_month", "age_months", "lag", F.coalesce(F.sum("paid").over(so_far), F.lit(0)).alias("known")
    )
    steps = triangle.withColumn("next", F.lead("known").over(so_far)).where("next IS NOT NULL")
    growth = steps.groupBy("lag").agg(F.coalesce(safe_div(F.sum("next"), F.sum("known")), F.lit(1.0)).alias("factor"))
    factors = growth.agg(F.array_sort(F.collect_list(F.struct("lag", "factor"))))

    current = with_scalar(triangle.where("lag = age_months"), "factors", factors)
    ahead = F.filter("factors", lambda f: f["lag"] >= F.col("age_months"))
    current = current.withColumn("development_factor", F.aggregate(ahead, F.lit(1.0), lambda product, f: product * f["factor"]))
    known = F.col("known").cast("double")
    return current.join(months.select("service_month", "eventual"), "service_month").select(
        "service_month",
        "age_months",
        known.alias("known_paid"),
        "development_factor",
        (known * F.col("development_factor")).alias("estimated_paid"),
        F.col("eventual").cast("double").alias("eventual_paid"),
    )
