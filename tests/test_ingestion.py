"""Incremental and streaming ingestion reproduce the batch results, reruns change nothing, writes round-trip."""

from __future__ import annotations

import os

import pytest

from claimwise.plans import claims_inputs, claims_tables, runs
from claimwise.session import read_table
from claimwise.sources import fhir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_and_stream_match_batch_bronze(spark, small_dir, scratch_dir):
    batch = rows(runs.fhir_bronze_load(spark, small_dir, os.path.join(scratch_dir, "batch")))
    incremental_root = os.path.join(scratch_dir, "incremental")
    assert rows(runs.fhir_incremental_load(spark, small_dir, incremental_root, runs=3)) == batch
    # A second run finds nothing new and leaves Bronze unchanged.
    assert rows(runs.fhir_incremental_load(spark, small_dir, incremental_root, runs=3)) == batch
    stream_root = os.path.join(scratch_dir, "stream")
    assert rows(runs.fhir_stream_ingest(spark, small_dir, stream_root)) == batch
    # Restarting from the checkpoint adds nothing.
    assert rows(runs.fhir_stream_ingest(spark, small_dir, stream_root)) == batch


FILES_SCHEMA = "file_path string, landed string, source_system string, content string"


def landed_files(spark, rows):
    return spark.createDataFrame(rows, FILES_SCHEMA).selectExpr(
        "file_path", "CAST(landed AS timestamp) AS landed_at", "source_system", "content"
    )


def patient(name, landed, text=None):
    """A made-up Patient file named after the patient and the time it landed."""
    return (f"{name} {landed}", landed, "clinic", text or f'{{"resourceType": "Patient", "id": "{name}"}}')


def test_split_bundles_give_the_same_rows(spark, small_dir, monkeypatch):
    files = read_table(spark, small_dir, "fhir_files")
    whole = rows(fhir.bronze_rows(files)), rows(fhir.fhir_strict_violations(files))
    monkeypatch.setattr(fhir, "LARGE_BYTES", 0)
    assert (rows(fhir.bronze_rows(files)), rows(fhir.fhir_strict_violations(files))) == whole


def test_odd_bundles_give_the_same_rows_in_both_sizes(spark, monkeypatch):
    """Made-up Bundles, each damaged or unusual in one place."""
    person = '{"resourceType": "Patient", "id": "p"}'
    odd = {
        "fine": '{"resourceType": "Bundle", "id": "b", "entry": [{"resource": %s}, {"fullUrl": "x"}, {"resource": null}]}' % person,
        "single quotes": "{'resourceType': 'Bundle', 'entry': []}",
        "name twice": '{"resourceType": "Bundle", "id": "b", "id": "c", "entry": [{"resource": %s}]}' % person,
        "name twice inside": '{"resourceType": "Bundle", "entry": [{"resource": {"resourceType": "Patient", "id": "p", "id": "q"}}]}',
        "text for a resource": '{"resourceType": "Bundle", "entry": [{"resource": "%s"}]}' % person.replace('"', '\\"'),
        "text for an entry": '{"resourceType": "Bundle", "entry": ["x", 5, {"resource": [%s]}]}' % person,
        "no entry": '{"resourceType": "Bundle", "id": 7}',
        "null entry": '{"resourceType": "Bundle", "entry": null}',
        "object for entries": '{"resourceType": "Bundle", "entry": {"resource": %s}}' % person,
        "cut off": '{"resourceType": "Bundle", "entry": [{"resource": %s}' % person,
        "more behind": '{"resourceType": "Bundle", "entry": [{"resource": %s}]} x' % person,
        "spaces around": '\n {"resourceType": "Bundle", "entry": [{"resource": %s}]} \n' % person,
    }
    files = landed_files(spark, [(name, "2024-01-01", "clinic", text) for name, text in odd.items()])
    small = rows(fhir.bronze_rows(files)), rows(fhir.fhir_strict_violations(files))
    monkeypatch.setattr(fhir, "LARGE_BYTES", 0)
    assert (rows(fhir.bronze_rows(files)), rows(fhir.fhir_strict_violations(files))) == small
    bad = {r[0] for r in small[0] if r[7] == "malformed_json"}
    assert bad == {"single quotes", "name twice", "name twice inside", "cut off"}


def test_streaming_monthly_trends_match_batch(spark, small_dir, scratch_dir):
    streamed = rows(runs.claims_stream_monthly(spark, small_dir, scratch_dir))
    assert streamed == rows(claims_tables.monthly_trends(spark, small_dir))


def test_claims_clean_load_round_trip(spark, small_dir, scratch_dir):
    written = rows(runs.claims_clean_load(spark, small_dir, scratch_dir))
    assert written == rows(claims_inputs.priced_claims(spark, small_dir))
    assert rows(runs.claims_clean_load(spark, small_dir, scratch_dir)) == written
