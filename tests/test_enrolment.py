"""Eligibility, coverage spans and the flat form of FHIR claims on small made-up Silver tables."""

from __future__ import annotations

import datetime as dt
import json

from claimwise.operators import fhir_silver, kpis
from claimwise.operators.fhir_bronze import dedupe_resources
from claimwise.plans import claims_inputs
from claimwise.plans.claims_results import ClaimResults
from claimwise.sources.fhir import bronze_rows

COVERAGE = "coverage_id string, patient_id string, coverage_type_code string, coverage_start date, coverage_end date"
HEADER = (
    "eob_id string, patient_id string, claim_type_code string, service_start date, claim_payment_amount double, coverage_reference string"
)


def day(text):
    return dt.date.fromisoformat(text) if text else None


def coverages(spark, rows):
    return spark.createDataFrame([(*r[:3], day(r[3]), day(r[4])) for r in rows], COVERAGE)


def eob(name, kind, amounts, **fields):
    """A made-up claim with one line per list of (adjudication code, amount)."""
    system = "https://bluebutton.cms.gov/resources/codesystem/"
    items = [
        {
            "sequence": number,
            "productOrService": {"coding": [{"system": system + "hcpcs", "code": f"code{number}"}]},
            "adjudication": [
                {"category": {"coding": [{"system": system + "adjudication", "code": f"CLM_LINE_{c}_AMT"}]}, "amount": {"value": v}}
                for c, v in line
            ],
        }
        for number, line in enumerate(amounts, 1)
    ]
    typed = {"resourceType": "ExplanationOfBenefit", "id": name, "type": {"coding": [{"system": system + "eob-type", "code": kind}]}}
    return typed | {"billablePeriod": {"start": "2024-02-10", "end": "2024-02-11"}, "item": items} | fields


def silver_of(spark, resources):
    files = spark.createDataFrame(
        [(str(i), dt.datetime(2024, 5, 1), "clinic", json.dumps(r)) for i, r in enumerate(resources)],
        "file_path string, landed_at timestamp, source_system string, content string",
    )
    return fhir_silver.build_silver(dedupe_resources(bronze_rows(files)))


def test_flat_claims_jobs_run_on_fhir_claims(spark, small_dir):
    from claimwise.plans.fhir_tables import fhir_claims_table as job

    claims = job(spark, small_dir)
    delivered = claims_inputs.cleaned_claims(spark, small_dir)
    assert [(f.name, f.dataType) for f in claims.schema] == [(f.name, f.dataType) for f in delivered.schema]
    results = ClaimResults(spark, small_dir, clean=claims)
    total = claims.agg({"paid_amount": "sum"}).first()[0]
    assert round(sum(r.total_paid for r in results.monthly.collect()), 2) == float(total) > 0
    assert round(sum(r.total_paid for r in results.provider_kpis.collect()), 2) == float(total)
    assert results.forecast.count() == 9 and results.queue.count() > 0 and results.scenario_summary.count() == 4
    assert kpis.denial_analysis(claims).columns
