"""Loading and preparing the flat-claims inputs shared by the claims jobs.

Each job takes the folder that holds the input tables (``claims_raw``,
``fee_schedule``, ``provider_service_prices``) and builds its plan from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.operators.cleaning import clean_claims
from claimwise.operators.pricing import apply_fee_schedule, enrich_with_benchmarks, weighted_benchmarks
from claimwise.session import table_path
from claimwise.sources.claims import fee_schedule_scan, provider_service_scan, read_claim_extract


def raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_claim_extract(spark, table_path(data_dir, "claims_raw"))


def cleaned_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_claims(raw_claims(spark, data_dir))


def fee_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return fee_schedule_scan(spark.read.parquet(table_path(data_dir, "fee_schedule")))


def provider_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_service_scan(spark.read.parquet(table_path(data_dir, "provider_service_prices")))


def benchmark_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_benchmarks(provider_service(spark, data_dir))


def fee_priced_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_fee_schedule(cleaned_claims(spark, data_dir), fee_schedule(spark, data_dir))


def priced_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claims priced against the fee schedule, then the provider-service benchmarks."""
    return enrich_with_benchmarks(fee_priced_claims(spark, data_dir), benchmark_table(spark, data_dir))
