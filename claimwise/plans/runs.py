"""End-to-end jobs that write their results: claims load and run, FHIR Bronze, Silver, Gold, population and profile.

Every job takes the input folder and an output root (by default a folder per
job under ``spark.claimwise.output.dir`` or the shared checkpoint folder) and
overwrites its tables, so a rerun replaces the earlier output. Tables feeding
later steps are read back from what was written, which cuts lineage and lets a
lost executor's work be recovered from storage.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators import (
    fhir_bronze,
    fhir_gold,
    fhir_profile,
    fhir_quality,
    fhir_silver,
    history,
    kpis,
    load_audit,
    providers,
    scenarios,
)
from claimwise.plans import claims_inputs
from claimwise.plans.claims_results import ClaimResults
from claimwise.plans.fhir_tables import landed_files
from claimwise.session import checkpointed, output_root, table_path
from claimwise.streaming import claims_history, claims_monthly, fhir_ingest
from claimwise.sources import fhir as fhir_source
from claimwise.sources.claims import REQUIRED_CLAIM_COLUMNS, require_columns
from claimwise.sources.sinks import csv_sink, metrics_json_sink, table_sink


def _root(spark: SparkSession, job: str, root: str | None, data_dir: str | None = None) -> str:
    """The job's output folder; without an explicit root, one folder per job and input folder."""
    if root:
        return root
    base = output_root(spark, job)
    if data_dir is None:
        return base
    slug = re.sub(r"[^A-Za-z0-9]+", "_", os.path.abspath(data_dir)).strip("_")
    return os.path.join(base, slug)


def _counts(spark: SparkSession, written: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of each written table, counted from storage."""
    rows = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# --- flat claims ---------------------------------------------------------------------------------

def claims_clean_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read extracts as text, check columns, clean, price and write ``claims_clean`` (overwriting)."""
    out = _root(spark, "claims_clean_load", root, data_dir)
    raw = claims_inputs.raw_claims(spark, data_dir)
    require_columns(raw, REQUIRED_CLAIM_COLUMNS, "claims extract")
    return table_sink(claims_inputs.priced_claims(spark, data_dir), os.path.join(out, "claims_clean"))


def claims_load_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Audit every extract file, and write the lines that aren't kept to the ``quarantine`` table."""
    out = _root(spark, "claims_load_audit", root, data_dir)
    raw = claims_inputs.raw_claims(spark, data_dir)
    outcomes = checkpointed(load_audit.line_outcomes(raw))
    table_sink(load_audit.quarantined_lines(raw, outcomes), os.path.join(out, "quarantine"))
    return table_sink(load_audit.claims_load_audit(outcomes), os.path.join(out, "load_audit"))


HISTORY_COLUMNS = [
    "claim_id", "version", "source_file", "line_no", "replaced_by", "change", "service_month", "allowed_amount",
    "paid_amount", "denial_flag", "paid_change",
]


def claims_history_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the extracts in delivery order into a table of every claim's versions; a rerun goes on where a stop left it."""
    held = claims_history.ClaimsHistory(spark, _root(spark, "claims_history_load", root, data_dir))
    return held.load(claims_inputs.raw_claims(spark, data_dir)).select(*HISTORY_COLUMNS)


def monthly_close_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write every monthly close once, and the names of files that belong to no month to ``set_aside``."""
    out = _root(spark, "monthly_close_run", root, data_dir)
    raw = claims_inputs.raw_claims(spark, data_dir)
    dated = history.close_month("source_file").isNotNull()
    table_sink(raw.where(~dated).select("source_file").distinct(), os.path.join(out, "set_aside"))
    versions = history.claim_versions(history.delivered_claims(raw.where(dated)))
    movements = checkpointed(history.close_movements(versions))
    return claims_history.freeze_closes(checkpointed(history.monthly_closes(movements)), os.path.join(out, "closes"))


def flat_claims_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean and price the claims, compute every KPI, provider, anomaly, forecast and scenario table, write all.

    The 18 required columns are checked before anything is written. Each table
    goes to its own directory and to a CSV copy with a header.
    """
    out = _root(spark, "flat_claims_run", root, data_dir)
    raw = claims_inputs.raw_claims(spark, data_dir)
    require_columns(raw, REQUIRED_CLAIM_COLUMNS, "claims extract")
    results = ClaimResults(spark, data_dir)
    claims_clean = table_sink(results.priced, os.path.join(out, "claims_clean"))
    marked, scns = scenarios.standard_scenarios(claims_clean)
    tables = {
        "weighted_benchmarks": lambda: results.benchmarks,
        "monthly_trends": lambda: results.monthly,
        "claims_summary": lambda: kpis.claims_summary(results.clean),
        "utilization_summary": lambda: results.utilization,
        "high_utilization_segments": lambda: kpis.high_utilization_segments(results.clean),
        "reimbursement_benchmarking": lambda: kpis.reimbursement_benchmarking(claims_clean),
        "cost_drivers": lambda: kpis.cost_drivers(claims_clean),
        "provider_kpis": lambda: results.provider_kpis,
        "provider_efficiency": lambda: results.scored.select(
            *providers.PROVIDER_KEYS, "efficiency_score", "efficiency_rank", "financial_risk"
        ),
        "provider_risk_score": lambda: results.risk,
        "provider_segments": lambda: results.segments,
        "anomaly_queue": lambda: results.queue,
        "forecast_monthly": lambda: results.forecast,
        "scenario_provider_rollup": lambda: results.scenario_rollup,
        "scenario_service_rollup": lambda: scenarios.service_rollup(marked, scns),
        "scenario_summary": lambda: results.scenario_summary,
    }
    written = {"claims_clean": claims_clean}
    csv_sink(claims_clean, os.path.join(out, "csv", "claims_clean"))
    for name, build in tables.items():
        written[name] = table_sink(build(), os.path.join(out, name))
        csv_sink(written[name], os.path.join(out, "csv", name))
    return _counts(spark, written)


# --- FHIR ----------------------------------------------------------------------------------------

def _bronze_write(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse once, write deduplicated Bronze and the audit of the rows before deduplication."""
    before = checkpointed(fhir_source.bronze_rows(landed_files(spark, data_dir)))
    bronze = table_sink(fhir_bronze.dedupe_resources(before), os.path.join(out, "bronze"))
    audit = table_sink(fhir_bronze.ingestion_audit(before), os.path.join(out, "ingestion_audit"))
    return bronze, audit


def fhir_bronze_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest every landed file into Bronze (bad content labelled, never failing) and write its audit."""
    bronze, _ = _bronze_write(spark, data_dir, _root(spark, "fhir_bronze_load", root, data_dir))
    return bronze


def _silver_write(bronze: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the seven Silver tables; the EOB JSON is parsed once into checkpointed records."""
    eobs = checkpointed(fhir_silver.eob_records(bronze))
    builders = fhir_silver.silver_builders(bronze, eobs)
    return {name: table_sink(build(), os.path.join(out, "silver", name)) for name, build in builders.items()}


def _silver_outputs(bronze: DataFrame, silver: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    quality = table_sink(fhir_quality.quality_checks(silver), os.path.join(out, "quality_checks"))
    table_sink(fhir_quality.silver_summary(bronze, silver), os.path.join(out, "silver_summary"))
    table_sink(fhir_quality.header_type_counts(silver["claim_header"]), os.path.join(out, "header_type_counts"))
    return {"quality_checks": quality}


def fhir_silver_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the seven Silver tables from Bronze, the quality checks, the Silver summary and type counts."""
    out = _root(spark, "fhir_silver_load", root, data_dir)
    bronze, _ = _bronze_write(spark, data_dir, out)
    silver = _silver_write(bronze, out)
    _silver_outputs(bronze, silver, out)
    return _counts(spark, silver)


def _gold_write(silver: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    gold = fhir_gold.build_gold(silver)
    written = {}
    for name in gold:
        written[name] = table_sink(gold[name], os.path.join(out, "gold", name))
        csv_sink(written[name], os.path.join(out, "gold_csv", name))
    metrics_json_sink(fhir_quality.gold_summary(silver, written), os.path.join(out, "metrics", "gold_summary"))
    metrics_json_sink(fhir_quality.gold_reconciliation(silver, written), os.path.join(out, "metrics", "gold_reconciliation"))
    return written


def fhir_gold_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the twelve Gold tables (with CSV copies) and the Gold summary and reconciliation metrics."""
    out = _root(spark, "fhir_gold_load", root, data_dir)
    bronze, _ = _bronze_write(spark, data_dir, out)
    silver = _silver_write(bronze, out)
    return _counts(spark, _gold_write(silver, out))


def fhir_population_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bronze, Silver, quality, Gold, reconciliations, manifests and a run summary with an overall status."""
    out = _root(spark, "fhir_population_run", root, data_dir)
    bronze, audit = _bronze_write(spark, data_dir, out)
    silver = _silver_write(bronze, out)
    _silver_outputs(bronze, silver, out)
    gold = _gold_write(silver, out)
    basis = table_sink(fhir_gold.claim_cost_basis(silver), os.path.join(out, "claim_cost_basis"))
    table_sink(fhir_quality.dataset_manifest(bronze, silver, gold, audit), os.path.join(out, "dataset_manifest"))
    csv_sink(fhir_quality.beneficiary_manifest(silver), os.path.join(out, "beneficiary_manifest"), sort_by=["beneficiary_alias"])
    population = table_sink(
        fhir_quality.population_reconciliation(bronze, silver, {**gold, "claim_cost_basis": basis}),
        os.path.join(out, "population_reconciliation"),
    )
    table_sink(fhir_quality.population_statistics(gold), os.path.join(out, "population_statistics"))
    recon = spark.read.json(os.path.join(out, "metrics", "gold_reconciliation"))
    layers = [("bronze", "bronze", bronze)] + [("silver", n, df) for n, df in silver.items()] + [
        ("gold", n, df) for n, df in gold.items()
    ]
    rows = [(layer, name, df.count()) for layer, name, df in layers]
    passed = recon.agg(F.bool_and("passed")).first()[0] and population.agg(F.bool_and("passed")).first()[0]
    rows.append(("run", "all_checks_passed", 1 if passed else 0))
    summary = spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
    duplicates = audit.select(F.lit("bronze").alias("layer"), F.lit("duplicate_keys").alias("table_name"), "duplicate_keys")
    metrics_json_sink(summary.unionByName(duplicates.withColumnRenamed("duplicate_keys", "row_count")),
                      os.path.join(out, "metrics", "run_summary"))
    return summary


def fhir_profile_run(spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Validate (failing on any violation when ``strict``), write profile tables and return the one-row summary."""
    out = _root(spark, "fhir_profile_run", root, data_dir)
    files = landed_files(spark, data_dir)
    violations = fhir_source.fhir_strict_validate(files, strict=strict)
    table_sink(violations, os.path.join(out, "violations"))
    resources = checkpointed(fhir_profile.profiled_resources(files))
    for name, fn in [
        ("resource_census", fhir_profile.resource_census),
        ("path_census", fhir_profile.path_census),
        ("observed_codes", fhir_profile.observed_codes),
        ("adjudication_profile", fhir_profile.adjudication_profile),
        ("service_date_range", fhir_profile.service_date_range),
    ]:
        table_sink(fn(resources), os.path.join(out, name))
    return table_sink(fhir_profile.profile_summary(resources), os.path.join(out, "profile_summary"))


# --- incremental and streaming ingestion ------------------------------------------------------

def fhir_incremental_load(spark: SparkSession, data_dir: str, root: str | None = None, runs: int = 4) -> DataFrame:
    """Incremental Bronze over several runs, each seeing the files landed up to its cutoff.

    Cutoffs are ``runs - 1`` landing-time quantiles, then a final run takes the
    rest; runs already recorded under ``root`` are not repeated.
    """
    out = _root(spark, "fhir_incremental_load", root, data_dir)
    files = landed_files(spark, data_dir)
    qs = [i / runs for i in range(1, runs)]
    # A handful of cutoff timestamps (one per run) come back to the driver.
    seconds = files.select(F.unix_micros("landed_at").alias("t")).agg(F.percentile_approx("t", qs, 1000)).first()[0] or []
    cutoffs = [spark.range(1).select(F.timestamp_micros(F.lit(int(t)))).first()[0] for t in seconds]
    return fhir_ingest.incremental_bronze(spark, files, out, cutoffs)


def incremental_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the files of each landing month in a run of its own and return one audit row per run."""
    out = _root(spark, "incremental_audit", root, data_dir)
    return fhir_ingest.monthly_bronze(spark, landed_files(spark, data_dir), out)


def fhir_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming Bronze ingestion of the landed-file table with checkpointed progress."""
    out = _root(spark, "fhir_stream_ingest", root, data_dir)
    return fhir_ingest.stream_bronze(
        spark, data_dir, out, os.path.join(out, "_checkpoint"), file_filter=os.path.basename(table_path(data_dir, "fhir_files"))
    )


def claims_stream_monthly(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming monthly trends over the claim extract rows with checkpointed progress."""
    out = _root(spark, "claims_stream_monthly", root, data_dir)
    return claims_monthly.stream_monthly_trends(
        spark, data_dir, out, os.path.join(out, "_checkpoint"), file_filter=os.path.basename(table_path(data_dir, "claims_raw"))
    )
