"""Claim versions, monthly closes and their durable tables on small hand-made extracts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from claimwise.operators.cleaning import clean_claims
from claimwise.plans import runs
from claimwise.sources.claims import CLAIMS_TEXT_SCHEMA
from claimwise.streaming.claims_history import ClaimsHistory

JANUARY, MARCH, APRIL = (f"claims_extract_2024{m}_S00.csv" for m in ("01", "03", "04"))


def extract(spark, rows):
    """Lines from (file, line, claim, service date, allowed, paid, denied, member months)."""
    names = [f.name for f in CLAIMS_TEXT_SCHEMA.fields]
    lines = []
    for file, line, claim, day, allowed, paid, denied, months in rows:
        values = dict.fromkeys(names, "x") | {
            "claim_id": claim, "member_id": "M", "provider_id": "P", "service_date": day, "paid_date": None,
            "billed_amount": "100", "allowed_amount": allowed, "paid_amount": paid, "member_responsibility": "0",
            "medicare_benchmark_amount": "1", "denial_flag": denied, "member_months": months,
        }
        lines.append((*(values[n] for n in names if n not in ("source_file", "line_no")), file, line))
    schema = ", ".join(f"{n} string" for n in names if n not in ("source_file", "line_no")) + ", source_file string, line_no bigint"
    return spark.createDataFrame(lines, schema)


LINES = [
    (JANUARY, 1, "A", "2024-01-05", "50", "40", "0", "10"),
    (JANUARY, 2, "A", "2024-01-05", "50", " 40.00 ", "0", "10"),
    (JANUARY, 3, "B", "2024-01-06", "50", "30", "1", "12"),
    (JANUARY, 4, "C", "not a date", "50", "30", "0", "12"),
    (MARCH, 1, "A", "2024-01-05", "50", "45", "0", "10"),
    (MARCH, 2, "B", "2024-01-06", "50", "30", "0", "12"),
    (MARCH, 3, "B", "2024-02-06", "50", "30", "0", "9"),
    (MARCH, 3, "B", "2024-02-06", "50", "30", "0", "9"),
    (APRIL, 1, "A", "2024-01-05", "50", "45", "1", "10"),
    (APRIL, 2, "D", "2024-01-09", "50", "5", "0", "8"),
]
VERSIONS = {
    ("A", 1, JANUARY, 1, MARCH, "new", 40, 0),
    ("A", 2, MARCH, 1, APRIL, "repriced", 45, 5),
    ("A", 3, APRIL, 1, None, "denied", 0, -45),
    ("B", 1, JANUARY, 3, MARCH, "new", 0, 0),
    ("B", 2, MARCH, 2, MARCH, "reinstated", 30, 30),
    ("B", 3, MARCH, 3, None, "corrected", 30, 0),
    ("D", 1, APRIL, 2, None, "new", 5, 0),
}


def rows(versions):
    found = versions.select("claim_id", "version", "source_file", "line_no", "replaced_by", "change", "paid_amount", "paid_change")
    return sorted(map(tuple, found.collect()))


def expected():
    return sorted((*v[:6], Decimal(v[6]), Decimal(v[7])) for v in VERSIONS)


@pytest.mark.parametrize("loads", [1, 2, 3])
def test_any_number_of_loads_gives_the_same_versions(spark, scratch_dir, loads):
    raw = extract(spark, LINES)
    held = ClaimsHistory(spark, scratch_dir)
    assert rows(held.load(raw, loads)) == expected()
    assert rows(held.load(raw.union(raw), loads)) == expected()
    assert held.loads().count() == loads


def test_written_closes_stay_and_odd_file_names_are_set_aside(spark, scratch_dir):
    data, out = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "out")
    odd = ("resend.csv", 1, "A", "2024-01-05", "1", "1", "0", "99")
    later = extract(spark, [*LINES, odd])
    until_march = later.where(F.col("source_file") != APRIL)
    for name, lines in (("march", until_march), ("april", later)):
        lines.write.parquet(os.path.join(data, name, "claims_raw.parquet"))
    first = {tuple(r) for r in runs.monthly_close_run(spark, os.path.join(data, "march"), out).collect()}
    second = [tuple(r) for r in runs.monthly_close_run(spark, os.path.join(data, "april"), out).collect()]
    assert len(first) == 3 and len(second) == 5 and first < set(second)
    assert {r.close_month for r in spark.read.parquet(os.path.join(out, "closes")).collect()} == {dt.date(2024, m, 1) for m in (1, 3, 4)}
    assert [r.source_file for r in spark.read.parquet(os.path.join(out, "set_aside")).collect()] == ["resend.csv"]
