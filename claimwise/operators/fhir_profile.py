"""Profiling of landed FHIR resources: census, field paths, codes, amounts, dates and availability.

Profiled resources are every object parsed from a landed file that is not a
Bundle plus every object resource of every Bundle entry; copies count each time
and malformed files are skipped. Unlike Silver, these views keep all codings
and references, not just the preferred one.

Field paths have no depth limit, so they are found by a short recursive walk
of each document inside ``mapInPandas``: Spark partitions the documents and
aggregates the per-document paths, Python only walks one document at a time.
"""

from __future__ import annotations

import json
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions.fhir_codes import (
    CARIN_ADJUDICATION_SYSTEM,
    CMS_ADJUDICATION_SYSTEMS,
    EOB_TYPE_SYSTEM,
    PROFILER_CODE_DESCRIPTIONS,
    PROFILER_CODE_MEANINGS,
    PROFILER_EOB_TYPES,
    literal_map,
)
from claimwise.functions.parse import iso_prefix_date
from claimwise.sources.fhir import bronze_rows_with_variant

CODING = "struct<system:string,code:string,display:string,version:string>"
CONCEPT = f"struct<coding:array<{CODING}>,text:string>"
REFERENCE = "struct<reference:string,identifier:struct<system:string,value:string>>"
PERIOD = "struct<start:string,end:string>"
ADJUDICATION = f"struct<category:{CONCEPT},amount:struct<value:double,currency:string>>"
PROFILE_EOB_SCHEMA = (
    f"id string, type {CONCEPT}, patient {REFERENCE}, provider {REFERENCE}, billablePeriod {PERIOD}, "
    f"payment struct<amount:struct<value:double>>, insurance array<struct<coverage:{REFERENCE}>>, "
    f"careTeam array<struct<sequence:int,provider:{REFERENCE},role:{CONCEPT}>>, "
    f"diagnosis array<struct<sequence:int,diagnosisCodeableConcept:{CONCEPT},diagnosisReference:{REFERENCE},type:array<{CONCEPT}>>>, "
    f"item array<struct<sequence:int,service:{CONCEPT},productOrService:{CONCEPT},servicedDate:string,"
    f"servicedPeriod:{PERIOD},careTeamSequence:array<int>,careTeamLinkId:array<int>,adjudication:array<{ADJUDICATION}>>>, "
    f"addItem array<struct<adjudication:array<{ADJUDICATION}>>>, total array<{ADJUDICATION}>"
)
MISSING_TYPE = "<missing>"


def profiled_resources(files: DataFrame) -> DataFrame:
    """(file_path, entry_index, resource_type, resource_id, raw_json) of every profiled resource."""
    rows = bronze_rows_with_variant(files).where(F.col("_resource").isNotNull())
    return rows.select("file_path", "entry_index", "resource_type", "resource_id", "raw_json")


def profiled_eobs(resources: DataFrame) -> DataFrame:
    """Profiled EOB resources typed with the profiler's schema in ``e``."""
    return resources.where(F.col("resource_type") == "ExplanationOfBenefit").select(
        "file_path", "entry_index", F.from_json("raw_json", PROFILE_EOB_SCHEMA).alias("e")
    )


def resource_census(resources: DataFrame) -> DataFrame:
    """Resources per type, with how many carry an id and how many distinct ids there are."""
    return resources.groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("resource_count"),
        F.count("resource_id").alias("ids"),
        F.countDistinct("resource_id").alias("distinct_ids"),
    )


def resource_listing(resources: DataFrame) -> DataFrame:
    """(resource_type, resource_id) of every profiled resource, NULL ids kept."""
    return resources.select("resource_type", "resource_id")


def top_level_fields(resources: DataFrame) -> DataFrame:
    """Distinct top-level keys per resource type, with how many resources carry each."""
    keys = resources.select(
        F.coalesce(F.col("resource_type"), F.lit(MISSING_TYPE)).alias("resource_type"),
        F.explode(F.json_object_keys("raw_json")).alias("field"),
    )
    return keys.groupBy("resource_type", "field").agg(F.count(F.lit(1)).alias("resources"))


# --- field paths --------------------------------------------------------------------------------

PATH_SCHEMA = "resource_type string, path string, is_array boolean, is_object boolean, numeric_values bigint, non_null boolean"


def _path_walker():
    """Build the per-document path walker.

    The helpers are nested so that Spark ships them to the Python workers by
    value; executors need only the standard library and pandas, not this package.
    """

    def visit(value, path, out):
        rec = out.setdefault(path, [False, False, 0, False])
        if value is not None:
            rec[3] = True
        if isinstance(value, dict):
            rec[1] = True
            for key, child in value.items():
                visit(child, f"{path}.{key}", out)
        elif isinstance(value, list):
            rec[0] = True
            element_path = path + "[]"
            out.setdefault(element_path, [True, False, 0, False])[0] = True
            for element in value:
                visit(element, element_path, out)
        elif isinstance(value, (int, float)) and not isinstance(value, bool):
            rec[2] += 1

    def paths_of(doc):
        out = {}
        for key, child in doc.items():
            visit(child, key, out)
        return out

    def batches(frames):
        for batch in frames:
            rows = []
            for rtype, raw in zip(batch["resource_type"], batch["raw_json"]):
                try:
                    doc = json.loads(raw)
                except (TypeError, ValueError):
                    continue
                if not isinstance(doc, dict):
                    continue
                for path, (is_array, is_object, numeric, non_null) in paths_of(doc).items():
                    rows.append((rtype, path, is_array, is_object, numeric, non_null))
            yield pd.DataFrame(rows, columns=["resource_type", "path", "is_array", "is_object", "numeric_values", "non_null"])

    return paths_of, batches


def document_paths(doc: dict) -> dict:
    """Every key path of one JSON object -> [is_array, is_object, numeric values, any non-null value].

    A list at path x yields x and x[]; its elements continue from x[].
    """
    return _path_walker()[0](doc)


def resource_paths(resources: DataFrame) -> DataFrame:
    """One row per (resource, path occurring in it) with the path's shape flags in that resource."""
    return resources.select("resource_type", "raw_json").mapInPandas(_path_walker()[1], PATH_SCHEMA)


def path_census(resources: DataFrame) -> DataFrame:
    """Every nested field path, whether it is an array or object path, and how many resources have it."""
    return resource_paths(resources).groupBy("path").agg(
        F.bool_or("is_array").alias("is_array"),
        F.bool_or("is_object").alias("is_object"),
        F.count(F.lit(1)).alias("resources"),
    )


DEFAULT_MISSING_PATHS = [
    "patient.reference",
    "billablePeriod.start",
    "billablePeriod.end",
    "provider",
    "careTeam[].provider",
    "diagnosis[]",
    "item[]",
    "item[].adjudication[]",
    "payment.amount.value",
    "insurance[].coverage.reference",
]


def missing_paths(
    resources: DataFrame, resource_type: str = "ExplanationOfBenefit", paths: list[str] | None = None
) -> DataFrame:
    """Per requested path: resources of the type that lack it or hold only nulls there."""
    paths = paths or DEFAULT_MISSING_PATHS
    typed = resources.where(F.col("resource_type") == resource_type)
    present = (
        resource_paths(typed)
        .where(F.col("non_null") & F.col("path").isin(*paths))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("_present"))
    )
    wanted = typed.sparkSession.createDataFrame([(p,) for p in paths], "path string")
    with_total = wanted.withColumn("resources", typed.agg(F.count(F.lit(1))).scalar())
    out = with_total.join(present, "path", "left")
    missing = F.col("resources") - F.coalesce(F.col("_present"), F.lit(0))
    return out.select(
        "path",
        F.col("resources").cast("bigint").alias("resources"),
        missing.cast("bigint").alias("missing"),
        F.coalesce(F.try_divide(missing.cast("double"), F.col("resources").cast("double")), F.lit(0.0)).alias("missing_share"),
    )


AMOUNT_WORDS = r"(?i)(amount|money|adjudication|benefit|cost|payment|total)"


def amount_paths(resources: DataFrame) -> DataFrame:
    """Numeric EOB paths ending in '.value' whose path names an amount-like word, with value counts."""
    eob = resources.where(F.col("resource_type") == "ExplanationOfBenefit")
    paths = resource_paths(eob).where(F.col("path").endswith(".value") & F.col("path").rlike(AMOUNT_WORDS))
    return paths.groupBy("path").agg(F.sum("numeric_values").alias("numeric_values")).where(F.col("numeric_values") > 0)


# --- codes --------------------------------------------------------------------------------------

def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def eob_type_counts(resources: DataFrame) -> DataFrame:
    """EOBs per claim type as the profiler recognizes it ('<unknown>' when no code is found)."""
    eobs = profiled_eobs(resources)
    codings = F.coalesce(F.col("e.type.coding"), F.array())
    known = _first(
        F.filter(
            codings,
            lambda c: c["code"].isin(*PROFILER_EOB_TYPES) & ((c["system"] == EOB_TYPE_SYSTEM) | (F.upper(c["code"]) == c["code"])),
        )
    )["code"]
    any_code = _first(F.filter(codings, lambda c: c["code"].isNotNull() & (c["code"] != "")))["code"]
    t = F.coalesce(known, any_code, F.lit("<unknown>"))
    return eobs.groupBy(t.alias("eob_type")).agg(F.count(F.lit(1)).alias("eob_count"))


def _concept_values(concept: Column) -> Column:
    codes = F.transform(F.coalesce(concept["coding"], F.array()), lambda c: c["code"])
    return F.filter(F.concat(codes, F.array(concept["text"])), lambda x: x.isNotNull())


def _all_adjudications(e: Column) -> Column:
    item_adj = F.flatten(F.transform(F.coalesce(e["item"], F.array()), lambda i: F.coalesce(i["adjudication"], F.array())))
    add_adj = F.flatten(F.transform(F.coalesce(e["addItem"], F.array()), lambda i: F.coalesce(i["adjudication"], F.array())))
    return F.concat(item_adj, add_adj, F.coalesce(e["total"], F.array()))


def observed_codes(resources: DataFrame) -> DataFrame:
    """Distinct codes and texts of EOB claim types and adjudication categories, with occurrences."""
    eobs = profiled_eobs(resources)
    e = F.col("e")
    types = eobs.select(F.lit("claim_type").alias("source"), F.explode(_concept_values(e["type"])).alias("value"))
    cats = eobs.select(
        F.lit("adjudication_category").alias("source"),
        F.explode(F.flatten(F.transform(_all_adjudications(e), lambda a: _concept_values(a["category"])))).alias("value"),
    )
    return types.unionByName(cats).groupBy("source", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def adjudication_observations(resources: DataFrame) -> DataFrame:
    """One row per object element of item[].adjudication[]: amount, currency and every category coding."""
    eobs = profiled_eobs(resources)
    items = eobs.select(F.col("e.id").alias("eob_id"), F.explode(F.col("e.item")).alias("item")).where(F.col("item").isNotNull())
    adj = items.select(
        "eob_id", F.col("item.sequence").alias("item_sequence"), F.posexplode(F.col("item.adjudication")).alias("adjudication_index", "a")
    ).where(F.col("a").isNotNull())
    return adj.select(
        "eob_id",
        F.col("item_sequence").cast("int"),
        F.col("adjudication_index").cast("int"),
        F.col("a.amount.value").alias("amount"),
        F.col("a.amount.currency").alias("currency"),
        F.coalesce(F.col("a.category.coding"), F.array().cast(f"array<{CODING}>")).alias("codings"),
    )


def _profiler_preferred(codings: Column) -> Column:
    """The first coding in a CMS adjudication system or described in the profiler dictionary."""
    described = list(PROFILER_CODE_DESCRIPTIONS)
    return _first(F.filter(codings, lambda c: c["system"].isin(*CMS_ADJUDICATION_SYSTEMS) | c["code"].isin(*described)))


def _meaning_map() -> Column:
    return literal_map({code: meaning for meaning, codes in PROFILER_CODE_MEANINGS.items() for code in codes})


def adjudication_profile(resources: DataFrame) -> DataFrame:
    """Per preferred adjudication code: occurrences, amount coverage, claim types, CARIN codes and status.

    Status is 'confirmed' when the profiler dictionary both describes the code
    and gives it an analytical meaning, 'candidate' when it only describes it,
    else 'unsupported'.
    """
    eobs = profiled_eobs(resources)
    type_code = F.coalesce(
        _first(F.filter(F.coalesce(F.col("e.type.coding"), F.array()), lambda c: c["system"] == EOB_TYPE_SYSTEM))["code"],
        _first(F.col("e.type.coding"))["code"],
    )
    items = eobs.select(type_code.alias("claim_type"), F.explode(F.col("e.item")).alias("item")).where(F.col("item").isNotNull())
    adj = items.select("claim_type", F.explode(F.col("item.adjudication")).alias("a")).where(F.col("a").isNotNull())
    codings = F.coalesce(F.col("a.category.coding"), F.array())
    code = F.coalesce(_profiler_preferred(codings)["code"], F.lit("<missing>"))
    carin = F.transform(F.filter(codings, lambda c: c["system"] == CARIN_ADJUDICATION_SYSTEM), lambda c: c["code"])
    per_code = adj.select(code.alias("code"), "claim_type", F.col("a.amount.value").alias("amount"), carin.alias("carin")).groupBy("code").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count("amount").alias("with_amount"),
        F.array_join(F.array_sort(F.collect_set("claim_type")), "|").alias("claim_types"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("carin")))), "|").alias("carin_codes"),
    )
    description = literal_map(PROFILER_CODE_DESCRIPTIONS)[F.col("code")]
    meaning = _meaning_map()[F.col("code")]
    return per_code.select(
        "code",
        "occurrences",
        "with_amount",
        F.try_divide(F.col("with_amount").cast("double"), F.col("occurrences").cast("double")).alias("amount_coverage"),
        "claim_types",
        "carin_codes",
        description.alias("description"),
        meaning.alias("meaning"),
        F.when(description.isNotNull() & meaning.isNotNull(), F.lit("confirmed"))
        .when(description.isNotNull(), F.lit("candidate"))
        .otherwise(F.lit("unsupported"))
        .alias("status"),
    )


def unknown_codes(resources: DataFrame) -> DataFrame:
    """Distinct preferred adjudication codes without a description in the profiler dictionary."""
    profile = adjudication_profile(resources)
    return profile.where(F.col("description").isNull()).select("code", "occurrences")


def service_codings(resources: DataFrame) -> DataFrame:
    """Every coding of every item's service and productOrService, with its path and position."""
    eobs = profiled_eobs(resources)
    items = eobs.select(F.col("e.id").alias("eob_id"), F.explode(F.col("e.item")).alias("item")).where(F.col("item").isNotNull())
    parts = []
    for field in ("service", "productOrService"):
        part = items.select(
            "eob_id",
            F.col("item.sequence").alias("item_sequence"),
            F.lit(f"item[].{field}.coding[]").alias("path"),
            F.posexplode(F.col(f"item.{field}.coding")).alias("coding_index", "c"),
        ).where(F.col("c").isNotNull())
        parts.append(part)
    both = parts[0].unionByName(parts[1])
    return both.select(
        "eob_id",
        F.col("item_sequence").cast("int"),
        "path",
        F.col("coding_index").cast("int"),
        F.col("c.system").alias("system"),
        F.col("c.code").alias("code"),
        F.col("c.display").alias("display"),
        F.col("c.version").alias("version"),
    )


def diagnosis_codings(resources: DataFrame) -> DataFrame:
    """Every diagnosis coding or reference with the entry's sorted, pipe-joined type codes."""
    eobs = profiled_eobs(resources)
    dx = eobs.select(F.col("e.id").alias("eob_id"), F.explode(F.col("e.diagnosis")).alias("d")).where(F.col("d").isNotNull())
    type_codes = F.filter(
        F.flatten(F.transform(F.coalesce(F.col("d.type"), F.array()), lambda t: F.transform(F.coalesce(t["coding"], F.array()), lambda c: c["code"]))),
        lambda x: x.isNotNull(),
    )
    types = F.when(F.size(type_codes) > 0, F.array_join(F.array_sort(type_codes), "|"))
    base = dx.select("eob_id", F.col("d.sequence").cast("int").alias("diagnosis_sequence"), types.alias("diagnosis_types"), "d")
    codings = base.select(
        "eob_id", "diagnosis_sequence", F.lit("diagnosisCodeableConcept").alias("source"),
        F.explode(F.col("d.diagnosisCodeableConcept.coding")).alias("c"), "diagnosis_types",
    ).where(F.col("c").isNotNull()).select(
        "eob_id", "diagnosis_sequence", "source", F.col("c.system").alias("system"), F.col("c.code").alias("code"),
        F.col("c.display").alias("display"), "diagnosis_types",
    )
    refs = base.where(F.col("d.diagnosisReference.reference").isNotNull()).select(
        "eob_id", "diagnosis_sequence", F.lit("diagnosisReference").alias("source"), F.lit(None).cast("string").alias("system"),
        F.col("d.diagnosisReference.reference").alias("code"), F.lit(None).cast("string").alias("display"), "diagnosis_types",
    )
    return codings.unionByName(refs)


def provider_references(resources: DataFrame) -> DataFrame:
    """Every provider mention: the EOB provider, each careTeam provider with roles, and item links."""
    eobs = profiled_eobs(resources).select(F.col("e.id").alias("eob_id"), "e")
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    top = eobs.where(F.col("e.provider").isNotNull()).select(
        "eob_id", F.lit("provider").alias("path"), F.col("e.provider.reference").alias("reference"),
        F.col("e.provider.identifier.value").alias("identifier_value"), null_i.alias("sequence"), null_i.alias("item_sequence"),
        null_s.alias("role_codes"),
    )
    team = eobs.select("eob_id", F.explode(F.col("e.careTeam")).alias("m")).where(F.col("m.provider").isNotNull())
    roles = F.transform(F.coalesce(F.col("m.role.coding"), F.array()), lambda c: c["code"])
    team_rows = team.select(
        "eob_id", F.lit("careTeam[].provider").alias("path"), F.col("m.provider.reference").alias("reference"),
        F.col("m.provider.identifier.value").alias("identifier_value"), F.col("m.sequence").cast("int").alias("sequence"),
        null_i.alias("item_sequence"), F.when(F.size(F.filter(roles, lambda r: r.isNotNull())) > 0, F.concat_ws("|", roles)).alias("role_codes"),
    )
    items = eobs.select("eob_id", F.explode(F.col("e.item")).alias("item")).where(F.col("item").isNotNull())
    links = []
    for field in ("careTeamSequence", "careTeamLinkId"):
        links.append(items.select(
            "eob_id", F.lit(f"item[].{field}").alias("path"), null_s.alias("reference"), null_s.alias("identifier_value"),
            F.explode(F.col(f"item.{field}")).alias("sequence"), F.col("item.sequence").cast("int").alias("item_sequence"),
            null_s.alias("role_codes"),
        ).withColumn("sequence", F.col("sequence").cast("int")))
    return top.unionByName(team_rows).unionByName(links[0]).unionByName(links[1])


def _eob_dates(e: Column) -> Column:
    item_dates = F.flatten(
        F.transform(
            F.coalesce(e["item"], F.array()),
            lambda i: F.array(i["servicedDate"], i["servicedPeriod"]["start"], i["servicedPeriod"]["end"]),
        )
    )
    return F.concat(F.array(e["billablePeriod"]["start"], e["billablePeriod"]["end"]), item_dates)


def service_date_range(resources: DataFrame) -> DataFrame:
    """Earliest and latest valid yyyy-MM-dd date over header and item date fields."""
    eobs = profiled_eobs(resources)
    dates = eobs.select(F.explode(_eob_dates(F.col("e"))).alias("raw")).select(iso_prefix_date("raw").alias("d"))
    return dates.agg(
        F.min("d").alias("min_date"), F.max("d").alias("max_date"), F.count("d").cast("bigint").alias("dated_values")
    )


# Fields whose availability is measured per claim type; amounts are found by their adjudication codes.
AVAILABILITY_AMOUNTS = {
    "submitted_amount": PROFILER_CODE_MEANINGS["submitted amount"],
    "allowed_amount": PROFILER_CODE_MEANINGS["allowed amount"],
    "provider_paid_amount": PROFILER_CODE_MEANINGS["provider paid amount"],
    "beneficiary_paid_amount": PROFILER_CODE_MEANINGS["beneficiary paid amount"],
    "covered_paid_amount": PROFILER_CODE_MEANINGS["covered paid amount"],
}


def _any_code_in(codes: Column, wanted: list[str]) -> Column:
    return F.exists(codes, lambda c: c.isin(*wanted))


def field_availability(resources: DataFrame) -> DataFrame:
    """Per EOB claim type and field: EOBs carrying the field and their share of the type's EOBs."""
    eobs = profiled_eobs(resources)
    e = F.col("e")
    t = F.coalesce(
        _first(F.filter(F.coalesce(e["type"]["coding"], F.array()), lambda c: c["system"] == EOB_TYPE_SYSTEM))["code"],
        _first(e["type"]["coding"])["code"],
        F.lit("<unknown>"),
    )
    items = F.coalesce(e["item"], F.array())
    item_codes = F.flatten(
        F.transform(items, lambda i: F.flatten(F.transform(F.coalesce(i["adjudication"], F.array()), lambda a: F.transform(
            F.coalesce(a["category"]["coding"], F.array()), lambda c: c["code"]))))
    )
    fields = {
        "patient": e["patient"]["reference"].isNotNull(),
        "billable_period_start": e["billablePeriod"]["start"].isNotNull(),
        "billable_period_end": e["billablePeriod"]["end"].isNotNull(),
        "provider": (e["provider"]["reference"].isNotNull() | e["provider"]["identifier"]["value"].isNotNull())
        | F.exists(F.coalesce(e["careTeam"], F.array()), lambda m: m["provider"].isNotNull()),
        "diagnosis": F.size(F.coalesce(e["diagnosis"], F.array())) > 0,
        "items": F.size(items) > 0,
        "service": F.exists(items, lambda i: F.size(F.coalesce(i["service"]["coding"], i["productOrService"]["coding"], F.array())) > 0),
        **{name: _any_code_in(item_codes, codes) for name, codes in AVAILABILITY_AMOUNTS.items()},
        "payment": e["payment"]["amount"]["value"].isNotNull(),
        "insurance": F.size(F.coalesce(e["insurance"], F.array())) > 0,
    }
    agg = eobs.groupBy(t.alias("claim_type")).agg(
        F.count(F.lit(1)).alias("eobs"), *[F.count_if(cond).alias(name) for name, cond in fields.items()]
    )
    long = agg.select(
        "claim_type", "eobs", F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("present")) for n in fields])).alias("_f")
    )
    return long.select(
        "claim_type", F.col("_f.field").alias("field"), "eobs", F.col("_f.present").cast("bigint").alias("present"),
        (F.col("_f.present") / F.col("eobs")).alias("share"),
    )


def profile_summary(resources: DataFrame) -> DataFrame:
    """One-row profile: resources, EOBs, lines, diagnoses, service codes, dates, unknown codes, shares."""
    eobs = profiled_eobs(resources)
    e = F.col("e")
    items = F.filter(F.coalesce(e["item"], F.array()), lambda i: i.isNotNull())
    per_eob = eobs.select(
        F.size(items).alias("_lines"),
        F.size(F.filter(F.coalesce(e["diagnosis"], F.array()), lambda d: d.isNotNull())).alias("_dx"),
        F.exists(items, lambda i: F.exists(F.coalesce(i["adjudication"], F.array()), lambda a: a["amount"]["value"].isNotNull())).alias("_fin"),
        (e["provider"].isNotNull() | F.exists(F.coalesce(e["careTeam"], F.array()), lambda m: m["provider"].isNotNull())).alias("_prov"),
        F.size(F.filter(items, lambda i: F.exists(
            F.concat(F.coalesce(i["service"]["coding"], F.array()), F.coalesce(i["productOrService"]["coding"], F.array())),
            lambda c: c["system"].contains("hcpcs") | c["system"].contains("cpt"),
        ))).alias("_hcpcs"),
    )
    counts = per_eob.agg(
        F.count(F.lit(1)).alias("eobs"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_dx"), F.lit(0)).cast("bigint").alias("diagnoses"),
        F.count_if("_fin").alias("_fin"),
        F.count_if("_prov").alias("_prov"),
        F.coalesce(F.sum("_hcpcs"), F.lit(0)).alias("_hcpcs"),
    )
    codes = service_codings(resources).agg(F.countDistinct("code").alias("v"))
    dates = service_date_range(resources)
    unknown = unknown_codes(resources).agg(F.count(F.lit(1)).alias("v"))
    out = counts.withColumn("resources", resources.agg(F.count(F.lit(1))).scalar())
    out = out.withColumn("service_codes", codes.scalar())
    out = out.withColumn("_dates", dates.select(F.struct("min_date", "max_date")).scalar())
    out = out.withColumn("unknown_codes", unknown.scalar())
    return out.select(
        F.col("resources").cast("bigint"),
        F.col("eobs").cast("bigint"),
        "lines",
        "diagnoses",
        F.col("service_codes").cast("bigint"),
        F.col("_dates.min_date").alias("min_service_date"),
        F.col("_dates.max_date").alias("max_service_date"),
        F.col("unknown_codes").cast("bigint"),
        F.try_divide(F.col("_fin").cast("double"), F.col("eobs").cast("double")).alias("share_eobs_with_financial"),
        F.try_divide(F.col("_prov").cast("double"), F.col("eobs").cast("double")).alias("share_eobs_with_provider"),
        F.try_divide(F.col("_hcpcs").cast("double"), F.col("lines").cast("double")).alias("share_items_hcpcs_cpt"),
    )
