"""Readers for flat claim extracts and the two price files.

Everything is read as text with a declared schema and typed by guarded parsers
(see ``functions.parse``), so a dirty value never fails a job and no schema is
ever inferred from the data.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.functions.parse import plain_decimal, safe_div, strict_iso_date, trim_ws

# The 18 columns a claims extract must carry.
REQUIRED_CLAIM_COLUMNS = [
    "claim_id",
    "member_id",
    "provider_id",
    "provider_name",
    "service_date",
    "paid_date",
    "diagnosis_code",
    "procedure_code",
    "service_category",
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "member_responsibility",
    "denial_flag",
    "region",
    "payer",
    "member_months",
    "medicare_benchmark_amount",
]
# Delivery bookkeeping: file name (sorts in delivery order) and 1-based line within it.
DELIVERY_COLUMNS = ["source_file", "line_no"]

CLAIMS_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in REQUIRED_CLAIM_COLUMNS]
    + [T.StructField("source_file", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
)


class MissingColumnsError(ValueError):
    """An input lacks columns that the operator requires."""


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {sorted(missing)}")


def read_claim_extract(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read claim extract rows with every claim column as text.

    CSV extracts are read with the declared text schema (never inferred); a
    Parquet copy of the extracts is read and its claim columns cast to text.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return spark.read.schema(CLAIMS_TEXT_SCHEMA).option("header", True).option("mode", "PERMISSIVE").csv(path)
    raw = spark.read.parquet(path)
    return raw.select(
        *[
            (F.col(c).cast("string") if c != "line_no" else F.col(c).cast("bigint")).alias(c)
            for c in raw.columns
        ]
    )


def claims_csv_scan(raw: DataFrame) -> DataFrame:
    """Delivered claim rows with the two dates parsed and every other value left as text."""
    require_columns(raw, REQUIRED_CLAIM_COLUMNS, "claims extract")
    cols = []
    for c in REQUIRED_CLAIM_COLUMNS + [c for c in DELIVERY_COLUMNS if c in raw.columns]:
        if c in ("service_date", "paid_date"):
            cols.append(strict_iso_date(c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


# --- fee schedule ---------------------------------------------------------------------------

FEE_SCHEDULE_REQUIRED = ["procedure_code", "benchmark_amount", "year"]


def fee_schedule_scan(prices: DataFrame) -> DataFrame:
    """Usable fee-schedule prices: code, amount and year present and the amount not negative."""
    require_columns(prices, FEE_SCHEDULE_REQUIRED, "fee schedule")
    amount = F.col("benchmark_amount")
    if not isinstance(prices.schema["benchmark_amount"].dataType, T.NumericType):
        amount = plain_decimal("benchmark_amount")
    year = F.col("year")
    if not isinstance(prices.schema["year"].dataType, T.IntegralType):
        year = plain_decimal("year")
    out = prices.select(
        F.col("procedure_code").cast("string").alias("procedure_code"),
        amount.cast("double").alias("benchmark_amount"),
        year.try_cast("int").alias("year"),
        (F.col("locality") if "locality" in prices.columns else F.lit(None)).cast("string").alias("locality"),
        (F.col("state") if "state" in prices.columns else F.lit(None)).cast("string").alias("state"),
    )
    return out.where(
        F.col("procedure_code").isNotNull()
        & F.col("benchmark_amount").isNotNull()
        & F.col("year").isNotNull()
        & (F.col("benchmark_amount") >= 0)
    )


# --- provider-service price file ---------------------------------------------------------------

# Accepted header spellings per standard column, after normalization; the first present wins.
PROVIDER_SERVICE_ALIASES = {
    "provider_npi": ["provider_npi", "npi", "rndrng_npi", "rendering_npi", "national_provider_identifier"],
    "provider_name": [
        "provider_name",
        "rndrng_prvdr_last_org_name",
        "rendering_provider_name",
        "provider_last_name_organization_name",
    ],
    "provider_first_name": ["provider_first_name", "rndrng_prvdr_first_name", "rendering_provider_first_name"],
    "provider_state": ["provider_state", "state", "rndrng_prvdr_state_abrvtn", "rendering_provider_state"],
    "procedure_code": ["procedure_code", "hcpcs_code", "hcpcs_cd", "hcpcs"],
    "service_description": ["service_description", "hcpcs_description", "hcpcs_desc", "description"],
    "number_of_services": ["number_of_services", "tot_srvcs", "total_services", "services", "line_srvc_cnt"],
    "submitted_charge_amount": [
        "submitted_charge_amount",
        "avg_sbmtd_chrg",
        "average_submitted_charge_amount",
        "average_submitted_charge",
    ],
    "medicare_allowed_amount": [
        "medicare_allowed_amount",
        "avg_mdcr_alowd_amt",
        "average_medicare_allowed_amount",
        "average_medicare_allowed",
    ],
    "medicare_payment_amount": [
        "medicare_payment_amount",
        "avg_mdcr_pymt_amt",
        "average_medicare_payment_amount",
        "average_medicare_payment",
    ],
}
PROVIDER_SERVICE_REQUIRED = [
    "provider_npi",
    "provider_name",
    "provider_state",
    "procedure_code",
    "service_description",
    "number_of_services",
    "submitted_charge_amount",
    "medicare_allowed_amount",
    "medicare_payment_amount",
]
PROVIDER_SERVICE_NUMERIC = [
    "number_of_services",
    "submitted_charge_amount",
    "medicare_allowed_amount",
    "medicare_payment_amount",
]


def normalize_header(name: str) -> str:
    """Lower-case; space and - / . ( ) $ become _; runs of _ collapse; edge _ removed."""
    out = re.sub(r"[ \-/.()$]", "_", name.strip().lower())
    out = re.sub(r"_+", "_", out)
    return out.strip("_")


def standardize_headers(raw: DataFrame) -> DataFrame:
    """Rename delivered headers to the standard names by alias; unknown headers keep their normalized name."""
    normalized = {}
    for c in raw.columns:
        normalized.setdefault(normalize_header(c), c)
    renames = {}
    for standard, aliases in PROVIDER_SERVICE_ALIASES.items():
        for alias in aliases:
            key = normalize_header(alias)
            if key in normalized:
                renames[normalized[key]] = standard
                break
    selected = []
    taken = set()
    for original in raw.columns:
        name = renames.get(original, normalize_header(original))
        if name in taken:
            continue
        taken.add(name)
        selected.append(F.col(f"`{original}`").alias(name))
    return raw.select(*selected)


def provider_service_scan(raw: DataFrame) -> DataFrame:
    """Clean provider × procedure price rows with services, plus payment and allowed to charge ratios."""
    std = standardize_headers(raw)
    require_columns(std, PROVIDER_SERVICE_REQUIRED, "provider-service price file")
    first = trim_ws(F.col("provider_first_name").cast("string")) if "provider_first_name" in std.columns else F.lit(None)
    name = trim_ws(F.col("provider_name").cast("string"))
    cols = {
        "provider_npi": trim_ws(F.col("provider_npi").cast("string")),
        "provider_name": F.when(first.isNotNull() & (first != ""), F.concat(name, F.lit(", "), first)).otherwise(name),
        "provider_state": F.upper(trim_ws(F.col("provider_state").cast("string"))),
        "procedure_code": trim_ws(F.col("procedure_code").cast("string")),
        "service_description": trim_ws(F.col("service_description").cast("string")),
    }
    for c in PROVIDER_SERVICE_NUMERIC:
        cols[c] = plain_decimal(F.col(c).cast("string")).cast("double")
    typed = std.select(*[v.alias(k) for k, v in cols.items()])
    kept = typed.where(
        F.col("procedure_code").isNotNull()
        & (F.col("procedure_code") != "")
        & (F.col("number_of_services") > 0)
    )
    return kept.select(
        *cols.keys(),
        safe_div(F.col("medicare_payment_amount"), F.col("submitted_charge_amount")).alias(
            "medicare_payment_to_charge_ratio"
        ),
        safe_div(F.col("medicare_allowed_amount"), F.col("submitted_charge_amount")).alias("allowed_to_charge_ratio"),
    )
