"""Claim cleaning: parse, drop unusable rows, keep the first delivery of each claim, repair amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.parse import MONEY, clipped_flag, is_blank, only_digits, repaired_amount, repaired_count
from claimwise.sources.claims import DELIVERY_COLUMNS, REQUIRED_CLAIM_COLUMNS, claims_csv_scan, require_columns

CLEAN_CLAIM_COLUMNS = [
    "claim_id",
    "member_id",
    "provider_id",
    "provider_name",
    "service_date",
    "paid_date",
    "service_month",
    "paid_month",
    "diagnosis_code",
    "procedure_code",
    "service_category",
    "region",
    "payer",
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "member_responsibility",
    "denial_flag",
    "is_paid_claim",
    "claim_count",
    "member_months",
    "medicare_benchmark_amount",
]

AMOUNT_COLUMNS = [
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "member_responsibility",
    "medicare_benchmark_amount",
]


def first_delivery(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Keep one row per ``key``: the first in ``order_cols`` order.

    The shuffle is on the claim key, whose copies are few, so no task receives
    a hot group. The first row is the one without an earlier row: a filter on the row
    number would also sort all rows before the shuffle, where few copies meet.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    return df.withColumn("_earlier", F.lag(F.lit(True)).over(w)).where("_earlier IS NULL").drop("_earlier")


def usable_lines(raw: DataFrame) -> DataFrame:
    """Delivered lines with claim, member and provider ids and a valid service date; dates parsed, the rest still text."""
    require_columns(raw, REQUIRED_CLAIM_COLUMNS, "claims extract")
    return claims_csv_scan(raw).where(
        ~is_blank("claim_id") & ~is_blank("member_id") & ~is_blank("provider_id") & F.col("service_date").isNotNull()
    )


def clean_claims(raw: DataFrame) -> DataFrame:
    """Clean raw claim extract rows into one typed row per claim_id.

    Steps, in order: require the 18 claim columns; parse dates strictly; drop
    rows without claim, member or provider id or without a service date; keep
    the first delivery of each claim (smallest source_file, line_no, else the
    smallest row by all columns); repair amounts (bad, NULL or negative → 0) and
    the denial flag (0/1); zero the paid amount of denied claims; cap allowed at
    billed and paid at allowed; add service and paid months and counters.

    Lines are repaired before the copies of a claim are brought together, as
    numbers take less room than their text.
    """
    usable = usable_lines(raw)
    order_cols = [c for c in DELIVERY_COLUMNS if c in usable.columns] or REQUIRED_CLAIM_COLUMNS
    delivered = {f"_delivered_{i}": F.col(c) for i, c in enumerate(order_cols)}
    typed = _repaired_values(usable.withColumns(delivered), list(delivered))
    return _with_months_and_counters(first_delivery(typed, "claim_id", list(delivered)))


def repaired_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The columns of clean claims for each of ``lines``, with amounts and flags repaired, and the columns ``keep`` as they are."""
    return _with_months_and_counters(_repaired_values(lines, keep), keep)


def _repaired_values(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The delivered columns of ``lines`` with amounts, counts and flags typed and repaired."""
    digits = F.col("_digits")
    typed = lines.withColumn("_digits", only_digits([*AMOUNT_COLUMNS, "member_months"])).select(
        *keep,
        *[F.col(c) for c in REQUIRED_CLAIM_COLUMNS if c not in AMOUNT_COLUMNS + ["denial_flag", "member_months"]],
        *[repaired_amount(c, digits).alias(c) for c in AMOUNT_COLUMNS],
        clipped_flag("denial_flag").alias("denial_flag"),
        repaired_count("member_months", digits).alias("member_months"),
    )
    paid = F.when(F.col("denial_flag") == 1, F.lit(0).cast(MONEY)).otherwise(F.col("paid_amount"))
    allowed = F.least(F.col("allowed_amount"), F.col("billed_amount"))
    return typed.withColumn("allowed_amount", allowed).withColumn("paid_amount", F.least(paid, F.col("allowed_amount")))


def _with_months_and_counters(repaired: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return repaired.select(
        *keep,
        "claim_id",
        "member_id",
        "provider_id",
        "provider_name",
        "service_date",
        "paid_date",
        F.trunc("service_date", "month").alias("service_month"),
        F.trunc("paid_date", "month").alias("paid_month"),
        "diagnosis_code",
        "procedure_code",
        "service_category",
        "region",
        "payer",
        *[F.col(c).cast(MONEY).alias(c) for c in ["billed_amount", "allowed_amount", "paid_amount", "member_responsibility"]],
        "denial_flag",
        (F.lit(1) - F.col("denial_flag")).cast("int").alias("is_paid_claim"),
        F.lit(1).cast("int").alias("claim_count"),
        F.col("member_months").cast("bigint").alias("member_months"),
        F.col("medicare_benchmark_amount").cast(MONEY).alias("medicare_benchmark_amount"),
    )
