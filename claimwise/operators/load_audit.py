"""What became of every delivered line of the claim extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.parse import is_blank, needs_repair, strict_iso_date
from claimwise.operators.cleaning import AMOUNT_COLUMNS
from claimwise.sources.claims import DELIVERY_COLUMNS, REQUIRED_CLAIM_COLUMNS, require_columns

OUTCOMES = ["missing_key", "bad_service_date", "resubmitted", "kept"]


def line_outcomes(raw: DataFrame) -> DataFrame:
    """One row per delivered line (source_file, line_no): its copies, its outcome and whether amounts were repaired.

    Outcomes follow the rules of ``clean_claims``: a line without a claim, member or
    provider id or without a valid service date is rejected; of the others, the
    first delivered of each claim is kept and later ones are resubmissions. Copies
    of a line, from extracts that were loaded twice, count as one line. Rows are
    grouped by claim, rejected ones by their line, so no group is large; only ids,
    places and flags are shuffled.
    """
    require_columns(raw, REQUIRED_CLAIM_COLUMNS + DELIVERY_COLUMNS, "claims extract")
    rejected = F.when(is_blank("claim_id") | is_blank("member_id") | is_blank("provider_id"), "missing_key").when(
        strict_iso_date("service_date").isNull(), "bad_service_date"
    )
    repaired = F.lit(False)
    for amount in AMOUNT_COLUMNS:
        repaired = repaired | needs_repair(amount)
    delivered = raw.select(*DELIVERY_COLUMNS, F.struct("claim_id", rejected.alias("rejected"), repaired.alias("repaired")).alias("line"))
    lines = delivered.groupBy(*DELIVERY_COLUMNS).agg(F.min("line").alias("line"), F.count("*").alias("copies"))
    usable = F.col("line.rejected").isNull()
    claim = [F.when(usable, F.col("line.claim_id")), F.when(~usable, F.struct(*DELIVERY_COLUMNS))]
    place = F.row_number().over(Window.partitionBy(*claim).orderBy(*DELIVERY_COLUMNS))
    lines = lines.withColumn("place", place)
    outcome = F.coalesce("line.rejected", F.when(F.col("place") == 1, "kept").otherwise("resubmitted"))
    return lines.select(*DELIVERY_COLUMNS, outcome.alias("outcome"), "line.repaired", "copies")


def claims_load_audit(outcomes: DataFrame) -> DataFrame:
    """Per extract file: rows delivered and repeated, lines by outcome, and kept lines with repaired amounts."""
    return outcomes.groupBy("source_file").agg(
        F.sum("copies").alias("delivered_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        *(F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES),
        F.count_if((F.col("outcome") == "kept") & F.col("repaired")).alias("repaired"),
    )


def quarantined_lines(raw: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every line that wasn't kept, once, as it was delivered, with its outcome."""
    refused = outcomes.where("outcome <> 'kept'").select(*DELIVERY_COLUMNS, "outcome")
    return raw.join(refused, DELIVERY_COLUMNS).dropDuplicates(DELIVERY_COLUMNS)
