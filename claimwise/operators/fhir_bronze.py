"""Bronze deduplication and ingestion audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.sources.fhir import BRONZE_COLUMNS, PROVENANCE_COLUMNS

RESOURCE_KEY = ["source_system", "source_dataset", "resource_type", "resource_id"]
DEDUPED_COLUMNS = BRONZE_COLUMNS + PROVENANCE_COLUMNS


def dedupe_resources(bronze: DataFrame) -> DataFrame:
    """One valid row per resource key, the earliest ingested; invalid and id-less rows all pass through.

    Ties on time go to the smaller file path, then entry position. One window
    over all rows: keyed rows are grouped by their resource key, every other row
    by its own (file_path, entry_index), which is unique, so it always survives.
    The input is read once, and copies of a resource are few, so no task
    receives a hot group. The earliest row is the one without an earlier row: a
    filter on the row number would also sort all texts before the shuffle.
    """
    keyed = F.col("valid_resource") & F.col("resource_id").isNotNull()
    groups = [F.when(keyed, F.col(c)) for c in RESOURCE_KEY] + [
        F.when(~keyed, F.col("file_path")),
        F.when(~keyed, F.col("entry_index")),
    ]
    w = Window.partitionBy(*groups).orderBy("ingested_at", "file_path", "entry_index")
    return bronze.withColumn("_earlier", F.lag(F.lit(True)).over(w)).where("_earlier IS NULL").select(*DEDUPED_COLUMNS)


AUDIT_COLUMNS = [
    "files",
    "resources",
    "valid_resources",
    "invalid_resources",
    "missing_id",
    "missing_resource_type",
    "patient_resources",
    "coverage_resources",
    "eob_resources",
    "first_ingested_at",
    "last_ingested_at",
    "duplicate_keys",
]


def ingestion_audit(bronze: DataFrame) -> DataFrame:
    """One-row audit of Bronze rows before deduplication.

    Counts come from one conditional aggregate; duplicated keys from a second
    aggregate on (type, id), combined as scalar subquery so no join is needed.
    """
    dup = (
        bronze.where(F.col("valid_resource") & F.col("resource_id").isNotNull())
        .groupBy("resource_type", "resource_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"))
    )
    counts = bronze.agg(
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("resources"),
        F.count_if(F.col("valid_resource")).alias("valid_resources"),
        F.count_if(~F.col("valid_resource")).alias("invalid_resources"),
        F.count_if(F.col("resource_id").isNull()).alias("missing_id"),
        F.count_if(F.col("resource_type").isNull()).alias("missing_resource_type"),
        F.count_if(F.col("resource_type") == "Patient").alias("patient_resources"),
        F.count_if(F.col("resource_type") == "Coverage").alias("coverage_resources"),
        F.count_if(F.col("resource_type") == "ExplanationOfBenefit").alias("eob_resources"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    out = counts.withColumn("duplicate_keys", dup.scalar())
    return out.select(*[F.col(c).cast("bigint") if c not in ("first_ingested_at", "last_ingested_at") else F.col(c) for c in AUDIT_COLUMNS])
