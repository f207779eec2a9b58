"""FHIR jobs: each function reads ``fhir_files`` from ``data_dir`` and returns one Bronze, Silver, Gold or quality table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.operators import enrolment, fhir_bronze, fhir_claims, fhir_gold, fhir_quality, fhir_silver, population_costs
from claimwise.session import LazyTables, checkpointed, output_root, table_path
from claimwise.sources import fhir as fhir_source
from claimwise.sources.sinks import csv_sink, metrics_json_sink


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "fhir_files"))


def bronze_before_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_source.bronze_rows(landed_files(spark, data_dir))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated Bronze, checkpointed: every Silver table reads it, so it is parsed once."""
    return checkpointed(fhir_bronze.dedupe_resources(bronze_before_dedupe(spark, data_dir)))


def silver_from(b: DataFrame, save: bool = True) -> LazyTables:
    """The seven Silver tables over Bronze ``b``, each built and checkpointed when first used.

    The EOB JSON is parsed once into checkpointed records that all five EOB
    tables read. A job that reads each table once leaves them unsaved (``save``), so
    that Spark builds only the columns which its result needs.
    """
    records: dict[str, DataFrame] = {}

    def eobs() -> DataFrame:
        if "r" not in records:
            records["r"] = checkpointed(fhir_silver.eob_records(b))
        return records["r"]

    builders = {
        "patient": lambda: fhir_silver.silver_patient(b),
        "coverage": lambda: fhir_silver.silver_coverage(b),
        "claim_header": lambda: fhir_silver.silver_claim_header(eobs=eobs()),
        "claim_line": lambda: fhir_silver.silver_claim_line(eobs=eobs()),
        "claim_line_financial": lambda: fhir_silver.silver_line_financial(eobs=eobs()),
        "claim_diagnosis": lambda: fhir_silver.silver_diagnosis(eobs=eobs()),
        "claim_provider": lambda: fhir_silver.silver_provider(eobs=eobs()),
    }
    return LazyTables(builders, materialize=save)


def silver_tables(spark: SparkSession, data_dir: str, save: bool = True) -> LazyTables:
    return silver_from(bronze(spark, data_dir), save)


def gold_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return fhir_gold.build_gold(silver_tables(spark, data_dir))


# --- Bronze -------------------------------------------------------------------------------------

def fhir_resource_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_source.fhir_resource_scan(landed_files(spark, data_dir))


def fhir_bundle_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_source.fhir_bundle_unnest(landed_files(spark, data_dir))


def fhir_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_source.fhir_provenance(landed_files(spark, data_dir))


def fhir_strict_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The violation list (not raising); use ``sources.fhir.fhir_strict_validate`` to fail on violations."""
    return fhir_source.fhir_strict_validate(landed_files(spark, data_dir), strict=False)


def dedupe_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze(spark, data_dir)


def ingestion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_bronze.ingestion_audit(bronze_before_dedupe(spark, data_dir))


# --- Silver -------------------------------------------------------------------------------------

def silver_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_silver.silver_patient(bronze(spark, data_dir))


def silver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_silver.silver_coverage(bronze(spark, data_dir))


def silver_claim_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_silver.silver_claim_header(bronze(spark, data_dir))


def silver_line_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_silver.silver_line_financial(bronze(spark, data_dir))


def silver_claim_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_silver.silver_claim_line(bronze(spark, data_dir))


def silver_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_silver.silver_diagnosis(bronze(spark, data_dir))


def silver_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_silver.silver_provider(bronze(spark, data_dir))


def header_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_quality.header_type_counts(fhir_silver.silver_claim_header(bronze(spark, data_dir)))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_quality.quality_checks(silver_tables(spark, data_dir))


def silver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bronze(spark, data_dir)
    return fhir_quality.silver_summary(b, silver_from(b))


# --- Gold ---------------------------------------------------------------------------------------

def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_gold.enriched_lines(silver_tables(spark, data_dir))


def claim_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_gold.claim_type_summary(silver_tables(spark, data_dir))


def financial_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_gold.financial_components(silver_tables(spark, data_dir)["claim_line_financial"])


def service_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_gold.service_costs(silver_tables(spark, data_dir, save=False))


def provider_reimbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_gold.provider_reimbursement(silver_tables(spark, data_dir))


def patient_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_gold.patient_utilization(silver_tables(spark, data_dir))


def monthly_reimbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_gold.monthly_reimbursement(silver_tables(spark, data_dir))


def claim_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_gold.claim_cost_basis(silver_tables(spark, data_dir))


def claim_cost_basis_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_gold.claim_cost_basis_strict(silver_tables(spark, data_dir))


def high_cost_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_gold.high_cost_claims(fhir_gold.claim_cost_basis(silver_tables(spark, data_dir)))


def member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_gold.member_months(silver_tables(spark, data_dir))


def pmpm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_tables(spark, data_dir)
    return fhir_gold.pmpm_summary(fhir_gold.monthly_reimbursement(silver), fhir_gold.member_months(silver))


def spending_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_tables(spark, data_dir)
    return fhir_gold.spending_concentration(silver, fhir_gold.claim_cost_basis(silver), fhir_gold.member_months(silver))


def provider_population(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_tables(spark, data_dir)
    return fhir_gold.provider_population(silver, fhir_gold.claim_cost_basis(silver))


def completeness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_tables(spark, data_dir)
    return fhir_quality.completeness_summary(silver, fhir_quality.quality_checks(silver))


# --- reconciliations and manifests -----------------------------------------------------------

def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_tables(spark, data_dir)
    return fhir_quality.gold_reconciliation(silver, fhir_gold.build_gold(silver))


def _reconciled_gold(silver: LazyTables) -> dict[str, DataFrame]:
    """The Gold tables of the population checks; what several of them read is saved once."""
    lines = checkpointed(fhir_gold.enriched_lines_wide(silver))
    basis = checkpointed(fhir_gold.claim_cost_basis(silver, lines))
    months = checkpointed(fhir_gold.member_months(silver))
    return {
        "financial_components": fhir_gold.financial_components(silver["claim_line_financial"]),
        "service_costs": fhir_gold.service_costs(silver, lines),
        "member_months": months,
        "pmpm_summary": fhir_gold.pmpm_summary(fhir_gold.monthly_reimbursement(silver, lines), months),
        "spending_concentration": fhir_gold.spending_concentration(silver, basis, months),
        "claim_cost_basis": basis,
    }


def population_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bronze(spark, data_dir)
    silver = silver_from(b)
    return fhir_quality.population_reconciliation(b, silver, _reconciled_gold(silver))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    before = checkpointed(bronze_before_dedupe(spark, data_dir))
    b = checkpointed(fhir_bronze.dedupe_resources(before))
    silver = silver_from(b)
    return fhir_quality.dataset_manifest(b, silver, fhir_gold.build_gold(silver), fhir_bronze.ingestion_audit(before))


def beneficiary_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest, also written as CSV into the output folder."""
    manifest = checkpointed(fhir_quality.beneficiary_manifest(silver_tables(spark, data_dir)))
    csv_sink(manifest, output_root(spark, "beneficiary_manifest"), sort_by=["beneficiary_alias"])
    return manifest


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold metrics, also written as JSON into the output folder."""
    silver = silver_tables(spark, data_dir)
    summary = checkpointed(fhir_quality.gold_summary(silver, fhir_gold.build_gold(silver)))
    metrics_json_sink(summary, output_root(spark, "gold_summary"))
    return summary


def population_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir_quality.population_statistics(gold_tables(spark, data_dir))


# --- enrolment and flat claims ------------------------------------------------------------------

def eligibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrolment.eligibility_audit(silver_tables(spark, data_dir))


def coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrolment.coverage_spans(fhir_silver.silver_coverage(bronze(spark, data_dir)))


def fhir_claims_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """FHIR claims as flat claims; pass them to ``ClaimResults`` to run the flat claims jobs on them."""
    return fhir_claims.fhir_claims_table(silver_tables(spark, data_dir))


# --- costs by diagnosis and demographics ------------------------------------------------------------

def condition_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_tables(spark, data_dir)
    return population_costs.condition_costs(fhir_gold.claim_cost_basis(silver), silver["claim_diagnosis"])


def pmpm_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bronze(spark, data_dir)
    silver = silver_from(b)
    patients = fhir_silver.silver_patient(b, keep=population_costs.DELIVERY)
    return population_costs.pmpm_by_demographics(
        patients, silver["claim_header"], fhir_gold.member_months(silver), fhir_gold.claim_cost_basis(silver)
    )
