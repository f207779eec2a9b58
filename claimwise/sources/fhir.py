"""Bronze readers for landed FHIR JSON: one row per resource, invalid content labelled, never thrown.

Each landed file is one row of text (a table of files, or ``read_fhir_directory``
for a folder of ``*.json``). The text is parsed once into a Variant with
``try_parse_json``; malformed text becomes NULL rather than an error. Bundles are
unnested with ``posexplode_outer`` so an entry keeps its 0-based position. A
Variant has a largest size, so the entries of large Bundles become a Variant each.
Both ways accept and reject the same texts.

A file is one value in one task, so a single huge Bundle cannot be split; the
work still spreads over files, which is where the volume is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.fhir_codes import (
    BENEFICIARY_ALIAS_SYSTEM,
    PROVENANCE_CLASSIFICATION_SYSTEM,
    SOURCE_DATASET_SYSTEM,
    SUPPORTED_RESOURCE_TYPES,
)

BRONZE_COLUMNS = [
    "file_path",
    "bundle_id",
    "entry_index",
    "resource_type",
    "resource_id",
    "patient_reference",
    "valid_resource",
    "error_reason",
    "raw_json",
    "source_system",
    "ingested_at",
]
#: Bundles with longer text are split before parsing.
LARGE_BYTES = 16 << 20
LARGE_BUNDLE = "resourceType string, id string, entry array<variant>, _corrupt_record string"
PROVENANCE_COLUMNS = ["provenance_classification", "source_dataset", "beneficiary_alias"]


def read_fhir_directory(spark: SparkSession, path: str, source_system: str) -> DataFrame:
    """Landed files from a folder of JSON files as (file_path, landed_at, source_system, content)."""
    files = spark.read.option("wholetext", True).text(path)
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.lit(source_system).alias("source_system"),
        F.col("value").alias("content"),
    )


def _get(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def is_json_object(v: Column) -> Column:
    """True when the Variant holds a JSON object (not NULL, null, an array or a scalar)."""
    return F.coalesce(_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def resource_fields(v: Column, raw: Column | None = None) -> dict[str, Column]:
    """Type, id, patient reference, validity and JSON text of one resource Variant.

    ``raw`` is the resource already serialized with ``to_json`` when the caller has it.
    """
    rtype = _get(v, "$.resourceType", "string")
    rid = _get(v, "$.id", "string")
    patient = F.coalesce(_get(v, "$.patient.reference", "string"), _get(v, "$.beneficiary.reference", "string"))
    error = (
        F.when(rtype.isNull() | (rtype == ""), F.lit("missing_resourceType"))
        .when(~rtype.isin(*SUPPORTED_RESOURCE_TYPES), F.lit("unsupported_resourceType"))
    )
    return {
        "resource_type": rtype,
        "resource_id": rid,
        "patient_reference": patient,
        "error_reason": error,
        "raw_json": raw if raw is not None else F.to_json(v),
    }


def with_document(files: DataFrame) -> DataFrame:
    """Add the parsed content: ``_large`` for Bundles over ``LARGE_BYTES``, else the Variant ``_doc``.

    ``_large`` holds the id and the entries. As when a text is parsed whole, quotes
    must be double and no name may occur twice.
    """
    split = F.from_json("content", LARGE_BUNDLE, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    large = files.withColumn("_split", F.when(F.octet_length("content") > LARGE_BYTES, split))
    names = F.json_object_keys("content")
    whole = F.col("_split._corrupt_record").isNull() & (F.col("_split.resourceType") == "Bundle")
    whole = whole & (F.size(names) == F.size(F.array_distinct(names)))
    # Nested, so that only the text of large Bundles is searched for its names.
    large = large.withColumn("_large", F.when(F.col("_split").isNotNull(), F.when(whole, F.col("_split")))).drop("_split")
    return large.withColumn("_doc", F.when(F.col("_large").isNull(), F.try_parse_json("content")))


def _entry_resources() -> Column:
    """The resource of every Bundle entry as a Variant, NULL where an entry has none."""
    large = F.transform("_large.entry", lambda e: _get(e, "$.resource", "variant"))
    # Taken in one step, as each step copies the resources.
    whole = _get(F.col("_doc"), "$.entry", "array<struct<resource:variant>>")
    return F.when(F.col("_large").isNotNull(), large).otherwise(F.transform(whole, lambda e: e["resource"]))


def parsed_files(files: DataFrame) -> DataFrame:
    """Landed files with the content parsed once (see ``with_document``) and ``_is_bundle`` set."""
    landed = files.select("file_path", "source_system", F.col("landed_at").alias("ingested_at"), "content")
    large = F.col("_large").isNotNull()
    # Text that parses and starts with '{' is an object; no copy of the document is needed to tell.
    is_object = large | (F.col("_doc").isNotNull() & F.col("content").rlike(r"^\s*\{"))
    is_bundle = F.coalesce(_get(F.col("_doc"), "$.resourceType", "string"), F.lit("")) == "Bundle"
    return with_document(landed).withColumn("_is_object", is_object).withColumn("_is_bundle", large | (F.col("_is_object") & is_bundle))


def _bronze_select(
    df: DataFrame, fields: dict[str, Column], bundle_id: Column, entry_index: Column, extra: list[str] | None = None
) -> DataFrame:
    error = fields["error_reason"]
    return df.select(
        *(extra or []),
        "file_path",
        bundle_id.cast("string").alias("bundle_id"),
        entry_index.cast("int").alias("entry_index"),
        fields["resource_type"].alias("resource_type"),
        fields["resource_id"].alias("resource_id"),
        fields["patient_reference"].alias("patient_reference"),
        error.isNull().alias("valid_resource"),
        error.alias("error_reason"),
        fields["raw_json"].alias("raw_json"),
        "source_system",
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
        fields.get("_resource", F.lit(None).cast("variant")).alias("_resource"),
    )


def bronze_rows_with_variant(files: DataFrame) -> DataFrame:
    """Bronze rows of plain files and Bundle entries in one pass, with the resource Variant in ``_resource``.

    Each file becomes an array of resources (the document itself, or each
    entry's resource) and is exploded once, so every file is parsed once. What
    is needed of the file is taken before that, so that its text travels only
    with malformed files, whose text is their raw_json.
    """
    parsed = parsed_files(files)
    doc = F.col("_doc")
    bundle = F.col("_is_bundle")
    items = F.when(bundle, _entry_resources()).otherwise(F.array(F.when(F.col("_is_object"), doc)))
    described = parsed.select(
        "file_path",
        "source_system",
        "ingested_at",
        "_is_object",
        "_is_bundle",
        F.when(bundle, F.coalesce("_large.id", _get(doc, "$.id", "string"))).alias("_bundle_id"),
        F.when(~bundle & ~F.col("_is_object"), F.col("content")).alias("_bad_text"),
        # Serialized before the rows are made, so that a filter on them doesn't serialize again.
        F.transform(items, lambda r: F.struct(r.alias("res"), F.to_json(r).alias("raw"))).alias("_items"),
    )
    exploded = described.select(*described.columns[:-1], F.posexplode_outer("_items").alias("_pos", "_item"))
    exploded = exploded.withColumns({"_res": F.col("_item.res"), "_raw": F.col("_item.raw")})
    res = F.col("_res")
    # The serialized resource starts with '{' exactly when there is an object resource.
    has_resource = F.coalesce(F.col("_raw").startswith("{"), F.lit(False))
    described = resource_fields(res, F.col("_raw"))
    error = (
        F.when(~bundle & ~F.col("_is_object"), F.lit("malformed_json"))
        .when(bundle & F.col("_pos").isNull(), F.lit("empty_bundle_entry"))
        .when(bundle & ~has_resource, F.lit("missing_bundle_entry_resource"))
        .otherwise(described["error_reason"])
    )
    fields = {
        "resource_type": F.when(has_resource, described["resource_type"]),
        "resource_id": F.when(has_resource, described["resource_id"]),
        "patient_reference": F.when(has_resource, described["patient_reference"]),
        "error_reason": error,
        "raw_json": F.when(has_resource, F.col("_raw")).otherwise(F.col("_bad_text")),
        "_resource": F.when(has_resource, res),
    }
    flagged = exploded.withColumn("_from_bundle", F.col("_is_bundle"))
    return _bronze_select(flagged, fields, F.col("_bundle_id"), F.coalesce(F.col("_pos"), F.lit(0)), extra=["_from_bundle"])


def fhir_resource_scan_with_variant(files: DataFrame) -> DataFrame:
    return bronze_rows_with_variant(files).where(~F.col("_from_bundle")).drop("_from_bundle")


def fhir_resource_scan(files: DataFrame) -> DataFrame:
    """One Bronze row per landed file that is not a Bundle; malformed or unsupported content is labelled."""
    return fhir_resource_scan_with_variant(files).drop("_resource")


def fhir_bundle_unnest_with_variant(files: DataFrame) -> DataFrame:
    return bronze_rows_with_variant(files).where(F.col("_from_bundle")).drop("_from_bundle")


def fhir_bundle_unnest(files: DataFrame) -> DataFrame:
    """One Bronze row per Bundle entry; empty Bundles and entries without a resource are labelled."""
    return fhir_bundle_unnest_with_variant(files).drop("_resource")


def _tag_code(tags: Column, system: str) -> Column:
    return F.try_element_at(F.transform(F.filter(tags, lambda t: t["system"] == system), lambda t: t["code"]), F.lit(1))


def with_provenance(bronze_with_variant: DataFrame) -> DataFrame:
    """Add provenance columns from the first meta.tag coding of each provenance system."""
    tags = _get(F.col("_resource"), "$.meta.tag", "array<struct<system:string,code:string>>")
    return (
        bronze_with_variant.withColumn("_tags", tags)
        .withColumn("provenance_classification", _tag_code(F.col("_tags"), PROVENANCE_CLASSIFICATION_SYSTEM))
        .withColumn("source_dataset", _tag_code(F.col("_tags"), SOURCE_DATASET_SYSTEM))
        .withColumn("beneficiary_alias", _tag_code(F.col("_tags"), BENEFICIARY_ALIAS_SYSTEM))
        .drop("_tags")
    )


def bronze_rows(files: DataFrame) -> DataFrame:
    """All Bronze rows (plain files and Bundle entries) with provenance, before deduplication."""
    both = bronze_rows_with_variant(files).drop("_from_bundle")
    return with_provenance(both).drop("_resource")


def fhir_provenance(files: DataFrame) -> DataFrame:
    """Provenance columns per Bronze row, keyed by file and entry."""
    rows = bronze_rows(files)
    return rows.select(
        "file_path",
        "entry_index",
        "provenance_classification",
        "source_dataset",
        "beneficiary_alias",
        F.col("provenance_classification").alias("source_type"),
        F.col("resource_id").alias("original_resource_id"),
    )


# --- strict validation ------------------------------------------------------------------------

class FhirValidationError(ValueError):
    """Strict validation found violations in landed FHIR files."""


def fhir_strict_violations(files: DataFrame) -> DataFrame:
    """One row per violation (file_path, entry_index, reason); no rows means every file is valid.

    A file has either a reason of its own or entries to look at, so one pass finds both.
    """
    parsed = with_document(files.select("file_path", "content"))
    doc, large = F.col("_doc"), F.col("_large").isNotNull()
    rtype = _get(doc, "$.resourceType", "string")
    # Text that parses and starts with '{' is an object.
    is_obj = doc.isNotNull() & F.col("content").rlike(r"^\s*\{")
    entry_present = _get(doc, "$.entry", "variant").isNotNull() & ~F.coalesce(
        F.is_variant_null(_get(doc, "$.entry", "variant")), F.lit(False)
    )
    entry_array = _get(doc, "$.entry", "array<variant>")
    supported = SUPPORTED_RESOURCE_TYPES + ["Bundle"]
    file_reason = (
        F.when(large, F.lit(None))
        .when(doc.isNull(), F.lit("invalid_json"))
        .when(~is_obj, F.lit("not_an_object"))
        .when(rtype.isNull() | (rtype == ""), F.lit("missing_resourceType"))
        .when(~rtype.isin(*supported), F.lit("unsupported_resourceType"))
        .when((rtype == "Bundle") & entry_present & entry_array.isNull(), F.lit("entry_not_array"))
    )
    entries = F.when(large | (is_obj & (rtype == "Bundle")), _entry_resources())
    described = parsed.select("file_path", file_reason.alias("_file_reason"), entries.alias("_entries"))
    rows = described.select("file_path", "_file_reason", F.posexplode_outer("_entries").alias("_pos", "_resource"))
    res = F.col("_resource")
    rows = rows.withColumn("_type", _get(res, "$.resourceType", "string"))
    etype = F.col("_type")
    entry_reason = (
        F.when(etype.isin(*SUPPORTED_RESOURCE_TYPES), F.lit(None))
        .when(~is_json_object(res), F.lit("entry_missing_resource"))
        .when(etype.isNull() | (etype == ""), F.lit("missing_resourceType"))
        .otherwise(F.lit("unsupported_resourceType"))
    )
    reason = F.coalesce("_file_reason", F.when(F.col("_pos").isNotNull(), entry_reason))
    found = rows.select("file_path", F.col("_pos").cast("int").alias("entry_index"), reason.alias("reason"))
    return found.where(F.col("reason").isNotNull())


def fhir_strict_validate(files: DataFrame, strict: bool = True) -> DataFrame:
    """Violations table; in strict mode raise ``FhirValidationError`` when it is not empty.

    The check is one distributed job that stops at the first violation found.
    """
    violations = fhir_strict_violations(files)
    if strict and not violations.isEmpty():
        sample = violations.limit(5).collect()
        raise FhirValidationError(
            "FHIR validation failed: " + "; ".join(f"{r.file_path}[{r.entry_index}]: {r.reason}" for r in sample)
        )
    return violations
