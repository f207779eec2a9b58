"""Silver: normalized Patient, Coverage and ExplanationOfBenefit tables from valid Bronze rows.

Each resource type is parsed once with ``from_json`` against a declared schema
(no inference); a field of the wrong JSON type becomes NULL while the rest of
the record survives. Codings are chosen and line amounts summed inside the
row with higher-order functions, so no explode-aggregate-join round trip is
needed for per-line values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions.fhir_codes import (
    CMS_ADJUDICATION_SYSTEMS,
    EOB_TYPE_SYSTEM,
    FINANCIAL_CODE_MAPPING,
    LINE_AMOUNT_CATEGORIES,
    SUPPORTED_CLAIM_TYPES,
    analytical_category_map,
    mapping_status_map,
)
from claimwise.functions.parse import fhir_date

CODING = "struct<system:string,code:string,display:string,version:string>"
CONCEPT = f"struct<coding:array<{CODING}>,text:string>"
REFERENCE = "struct<reference:string,display:string,identifier:struct<system:string,value:string>>"
PERIOD = "struct<start:string,end:string>"
MONEY = "struct<value:double,currency:string>"

PATIENT_SCHEMA = (
    "id string, gender string, birthDate string, deceasedBoolean boolean, deceasedDateTime string, "
    "address array<struct<use:string,state:string,postalCode:string>>"
)
COVERAGE_SCHEMA = (
    f"id string, status string, type {CONCEPT}, beneficiary {REFERENCE}, subscriber {REFERENCE}, "
    f"payor array<{REFERENCE}>, period {PERIOD}"
)
ADJUDICATION = f"struct<category:{CONCEPT},amount:{MONEY},reason:{CONCEPT}>"
ITEM = (
    f"struct<sequence:int,service:{CONCEPT},productOrService:{CONCEPT},servicedDate:string,"
    f"servicedPeriod:{PERIOD},quantity:struct<value:double>,careTeamSequence:array<int>,careTeamLinkId:array<int>,"
    f"adjudication:array<{ADJUDICATION}>>"
)
EOB_SCHEMA = (
    f"id string, status string, type {CONCEPT}, patient {REFERENCE}, provider {REFERENCE}, "
    f"billablePeriod {PERIOD}, payment struct<amount:{MONEY}>, "
    f"insurance array<struct<focal:boolean,coverage:{REFERENCE}>>, "
    f"careTeam array<struct<sequence:int,provider:{REFERENCE},role:{CONCEPT}>>, "
    f"diagnosis array<struct<sequence:int,diagnosisCodeableConcept:{CONCEPT},diagnosisReference:{REFERENCE},type:array<{CONCEPT}>>>, "
    f"item array<{ITEM}>"
)

MAPPED_CODES = list(FINANCIAL_CODE_MAPPING)


def first(arr: Column) -> Column:
    """First element, NULL for an empty or NULL array (never an error)."""
    return F.try_element_at(arr, F.lit(1))


def last_segment(ref: Column) -> Column:
    """Text after the last '/', the whole text when there is none; NULL stays NULL."""
    return F.regexp_extract(ref, r"([^/]*)$", 1)


def valid_of_type(bronze: DataFrame, resource_type: str) -> DataFrame:
    return bronze.where(F.col("valid_resource") & (F.col("resource_type") == resource_type))


def silver_patient(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per valid Patient: gender, birth date, deceased flag and the home (else first) address.

    The Bronze columns in ``keep`` follow as they are.
    """
    p = valid_of_type(bronze, "Patient").select("resource_id", *keep, F.from_json("raw_json", PATIENT_SCHEMA).alias("r"))
    addresses = F.coalesce(F.col("r.address"), F.array())
    addr = F.coalesce(first(F.filter(addresses, lambda a: a["use"] == "home")), first(addresses))
    return p.select(
        F.col("r.id").alias("patient_id"),
        F.col("r.gender").alias("gender"),
        fhir_date(F.col("r.birthDate")).alias("birth_date"),
        (F.coalesce(F.col("r.deceasedBoolean"), F.lit(False)) | F.col("r.deceasedDateTime").isNotNull()).alias("deceased_flag"),
        addr["state"].alias("state"),
        addr["postalCode"].alias("postal_code"),
        F.col("resource_id").alias("source_resource_id"),
        *keep,
    )


def silver_coverage(bronze: DataFrame) -> DataFrame:
    """One row per valid Coverage: patient, status, first type coding, subscriber, first payor, period."""
    c = valid_of_type(bronze, "Coverage").select(
        "resource_id", "source_dataset", "provenance_classification", F.from_json("raw_json", COVERAGE_SCHEMA).alias("r")
    )
    coding = first(F.col("r.type.coding"))
    return c.select(
        F.col("r.id").alias("coverage_id"),
        last_segment(F.col("r.beneficiary.reference")).alias("patient_id"),
        F.col("r.status").alias("coverage_status"),
        coding["code"].alias("coverage_type_code"),
        coding["display"].alias("coverage_type_display"),
        F.col("r.subscriber.reference").alias("subscriber_reference"),
        first(F.col("r.payor"))["reference"].alias("payor_reference"),
        fhir_date(F.col("r.period.start")).alias("coverage_start"),
        fhir_date(F.col("r.period.end")).alias("coverage_end"),
        "source_dataset",
        "provenance_classification",
        F.col("resource_id").alias("source_resource_id"),
    )


def parsed_eobs(bronze: DataFrame) -> DataFrame:
    """Valid EOB rows with the typed resource in ``r``."""
    return valid_of_type(bronze, "ExplanationOfBenefit").select(
        F.col("resource_id").alias("source_resource_id"), F.from_json("raw_json", EOB_SCHEMA).alias("r")
    )


def claim_type_code(codings: Column) -> Column:
    """First coding in the EOB-type system, else the first supported type code, else the first code."""
    return F.coalesce(
        first(F.filter(codings, lambda c: c["system"] == EOB_TYPE_SYSTEM))["code"],
        first(F.filter(codings, lambda c: c["code"].isin(*SUPPORTED_CLAIM_TYPES)))["code"],
        first(codings)["code"],
    )


def _eob_header_columns(r: Column) -> dict[str, Column]:
    """Header columns; expects ``claim_type_code`` already computed by ``_with_header_keys``."""
    codings = F.coalesce(r["type"]["coding"], F.array())
    code = F.col("claim_type_code")
    display = F.coalesce(first(F.filter(codings, lambda c: c["code"] == code))["display"], first(codings)["display"])
    start = fhir_date(r["billablePeriod"]["start"])
    end = fhir_date(r["billablePeriod"]["end"])
    return {
        "eob_id": F.col("eob_id"),
        "patient_id": F.col("patient_id"),
        "claim_status": r["status"],
        "claim_type_code": code,
        "claim_type_display": display,
        "service_start": start,
        "service_end": end,
        "service_duration_days": (F.datediff(end, start) + 1).cast("int"),
        "provider_reference": F.coalesce(r["provider"]["reference"], r["provider"]["identifier"]["value"]),
        "coverage_reference": first(r["insurance"])["coverage"]["reference"],
        "diagnosis_count": F.coalesce(F.size(r["diagnosis"]), F.lit(0)).cast("int"),
        "line_item_count": F.coalesce(F.size(r["item"]), F.lit(0)).cast("int"),
        "claim_payment_amount": r["payment"]["amount"]["value"],
    }


def silver_claim_header(bronze: DataFrame | None = None, eobs: DataFrame | None = None) -> DataFrame:
    """One header per valid EOB."""
    eobs = eobs if eobs is not None else eob_records(bronze)
    cols = _eob_header_columns(F.col("r"))
    return eobs.select(*[v.alias(k) for k, v in cols.items()], "source_resource_id")


def eob_records(bronze: DataFrame) -> DataFrame:
    """Valid EOBs parsed once: the typed resource ``r`` plus eob_id, patient_id and claim_type_code.

    The five EOB tables read these records; materialize them once when several
    tables are built so the JSON is parsed a single time.
    """
    return _with_header_keys(parsed_eobs(bronze))


def _with_header_keys(eobs: DataFrame) -> DataFrame:
    r = F.col("r")
    codings = F.coalesce(r["type"]["coding"], F.array())
    return eobs.select(
        "source_resource_id",
        "r",
        r["id"].alias("eob_id"),
        last_segment(r["patient"]["reference"]).alias("patient_id"),
        claim_type_code(codings).alias("claim_type_code"),
    )


def preferred_adjudication_code(codings: Column) -> Column:
    """First code in a CMS adjudication system, else the first mapped code, else the first code."""
    codings = F.coalesce(codings, F.array())
    return F.coalesce(
        first(F.filter(codings, lambda c: c["system"].isin(*CMS_ADJUDICATION_SYSTEMS)))["code"],
        first(F.filter(codings, lambda c: c["code"].isin(*MAPPED_CODES)))["code"],
        first(codings)["code"],
    )


def silver_line_financial(bronze: DataFrame | None = None, eobs: DataFrame | None = None) -> DataFrame:
    """One row per item adjudication with its preferred code, amount, mapping status and category."""
    eobs = eobs if eobs is not None else eob_records(bronze)
    items = eobs.select(
        "source_resource_id", "eob_id", "claim_type_code", F.explode(F.col("r.item")).alias("item")
    ).where(F.col("item").isNotNull())
    adj = items.select(
        "source_resource_id",
        "eob_id",
        "claim_type_code",
        F.col("item.sequence").alias("line_number"),
        F.explode(F.col("item.adjudication")).alias("a"),
    ).where(F.col("a").isNotNull())
    codings = F.coalesce(F.col("a.category.coding"), F.array())
    coded = adj.withColumn("_code", preferred_adjudication_code(codings))
    code = F.col("_code")
    chosen = first(F.filter(codings, lambda c: c["code"] == code))
    status = mapping_status_map()[code]
    category = analytical_category_map()[code]
    return coded.select(
        "eob_id",
        F.col("line_number").cast("int").alias("line_number"),
        "claim_type_code",
        code.alias("adjudication_code"),
        chosen["display"].alias("adjudication_display"),
        chosen["system"].alias("code_system"),
        F.col("a.amount.value").alias("amount"),
        F.col("a.amount.currency").alias("currency"),
        F.coalesce(status, F.lit("unsupported")).alias("mapping_status"),
        F.coalesce(category, F.lit("unknown")).alias("analytical_category"),
        "source_resource_id",
    )


def _preferred_service_coding(item: Column) -> Column:
    service = item["service"]["coding"]
    codings = F.when(F.size(F.coalesce(service, F.array())) > 0, service).otherwise(
        F.coalesce(item["productOrService"]["coding"], F.array())
    )
    return F.coalesce(
        first(F.filter(codings, lambda c: c["system"].contains("hcpcs"))),
        first(F.filter(codings, lambda c: c["system"].contains("cpt"))),
        first(codings),
    )


def tagged_adjudications(adjudications: Column) -> Column:
    """Per adjudication of an item: its analytical category and numeric amount."""
    categories = analytical_category_map()
    return F.transform(
        F.coalesce(adjudications, F.array()),
        lambda a: F.struct(
            categories[preferred_adjudication_code(a["category"]["coding"])].alias("cat"), a["amount"]["value"].alias("v")
        ),
    )


def line_category_amount(tagged: Column, category: str) -> Column:
    """Sum of the tagged amounts in ``category`` in one pass; NULL when the item has none with an amount."""
    return F.aggregate(
        tagged,
        F.lit(None).cast("double"),
        lambda acc, t: F.when((t["cat"] == category) & t["v"].isNotNull(), F.coalesce(acc, F.lit(0.0)) + t["v"]).otherwise(acc),
    )


def silver_claim_line(bronze: DataFrame | None = None, eobs: DataFrame | None = None) -> DataFrame:
    """One row per EOB item: preferred service coding, date, quantity and the eight line amounts."""
    eobs = eobs if eobs is not None else eob_records(bronze)
    items = eobs.select(
        "source_resource_id", "eob_id", "patient_id", "claim_type_code", F.explode(F.col("r.item")).alias("item")
    ).where(F.col("item").isNotNull())
    item = F.col("item")
    prepared = items.select(
        "source_resource_id",
        "eob_id",
        "patient_id",
        "claim_type_code",
        item["sequence"].cast("int").alias("line_number"),
        fhir_date(F.coalesce(item["servicedDate"], item["servicedPeriod"]["start"])).alias("service_date"),
        _preferred_service_coding(item).alias("_coding"),
        item["quantity"]["value"].alias("quantity"),
        tagged_adjudications(item["adjudication"]).alias("_tagged"),
    )
    return prepared.select(
        "eob_id",
        "line_number",
        "patient_id",
        "claim_type_code",
        "service_date",
        F.col("_coding.code").alias("service_code"),
        F.col("_coding.display").alias("service_display"),
        F.col("_coding.system").alias("service_code_system"),
        "quantity",
        *[line_category_amount(F.col("_tagged"), c).alias(c) for c in LINE_AMOUNT_CATEGORIES],
        "source_resource_id",
    )


def silver_diagnosis(bronze: DataFrame | None = None, eobs: DataFrame | None = None) -> DataFrame:
    """One row per EOB diagnosis: first coding and the pipe-joined diagnosis type codes."""
    eobs = eobs if eobs is not None else eob_records(bronze)
    dx = eobs.select("source_resource_id", "eob_id", "patient_id", F.explode(F.col("r.diagnosis")).alias("d")).where(
        F.col("d").isNotNull()
    )
    coding = first(F.col("d.diagnosisCodeableConcept.coding"))
    type_codes = F.flatten(
        F.transform(F.coalesce(F.col("d.type"), F.array()), lambda t: F.transform(F.coalesce(t["coding"], F.array()), lambda c: c["code"]))
    )
    return dx.select(
        "eob_id",
        "patient_id",
        F.col("d.sequence").cast("int").alias("diagnosis_sequence"),
        coding["code"].alias("diagnosis_code"),
        coding["display"].alias("diagnosis_display"),
        coding["system"].alias("diagnosis_code_system"),
        F.concat_ws("|", type_codes).alias("diagnosis_type"),
        "source_resource_id",
    )


CARE_TEAM_SOURCE = "careTeam.provider"
PROVIDER_IDENTIFIER_SOURCE = "ExplanationOfBenefit.provider.identifier"
PROVIDER_REFERENCE_SOURCE = "ExplanationOfBenefit.provider.reference"


def silver_provider(bronze: DataFrame | None = None, eobs: DataFrame | None = None) -> DataFrame:
    """Provider attribution: one row per careTeam member, else one row from the EOB provider."""
    eobs = eobs if eobs is not None else eob_records(bronze)
    r = F.col("r")
    members = F.filter(F.coalesce(r["careTeam"], F.array()), lambda m: m.isNotNull())
    team_rows = F.transform(
        members,
        lambda m: F.struct(
            m["provider"]["identifier"]["value"].alias("provider_identifier"),
            m["provider"]["reference"].alias("provider_reference"),
            first(m["role"]["coding"])["code"].alias("provider_role_code"),
            first(m["role"]["coding"])["display"].alias("provider_role_display"),
            F.lit(CARE_TEAM_SOURCE).alias("provider_source"),
        ),
    )
    ident = r["provider"]["identifier"]["value"]
    ref = r["provider"]["reference"]
    fallback = F.when(
        ident.isNotNull() | ref.isNotNull(),
        F.array(
            F.struct(
                ident.alias("provider_identifier"),
                ref.alias("provider_reference"),
                F.lit(None).cast("string").alias("provider_role_code"),
                F.lit(None).cast("string").alias("provider_role_display"),
                F.when(ident.isNotNull(), F.lit(PROVIDER_IDENTIFIER_SOURCE))
                .otherwise(F.lit(PROVIDER_REFERENCE_SOURCE))
                .alias("provider_source"),
            )
        ),
    ).otherwise(F.array())
    chosen = F.when(F.size(members) > 0, team_rows).otherwise(fallback)
    rows = eobs.select("source_resource_id", "eob_id", "patient_id", F.explode(chosen).alias("p"))
    return rows.select(
        "eob_id",
        "patient_id",
        "p.provider_identifier",
        "p.provider_reference",
        "p.provider_role_code",
        "p.provider_role_display",
        "p.provider_source",
        "source_resource_id",
    )


SILVER_NAMES = [
    "patient",
    "coverage",
    "claim_header",
    "claim_line",
    "claim_line_financial",
    "claim_diagnosis",
    "claim_provider",
]


def silver_builders(bronze: DataFrame, eobs: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Zero-argument builders of the seven Silver tables; the EOB tables share ``eobs`` when given."""
    records = (lambda: eobs) if eobs is not None else (lambda: eob_records(bronze))
    return {
        "patient": lambda: silver_patient(bronze),
        "coverage": lambda: silver_coverage(bronze),
        "claim_header": lambda: silver_claim_header(eobs=records()),
        "claim_line": lambda: silver_claim_line(eobs=records()),
        "claim_line_financial": lambda: silver_line_financial(eobs=records()),
        "claim_diagnosis": lambda: silver_diagnosis(eobs=records()),
        "claim_provider": lambda: silver_provider(eobs=records()),
    }


def build_silver(bronze: DataFrame, eobs: DataFrame | None = None) -> dict[str, DataFrame]:
    """All seven Silver tables from deduplicated Bronze, keyed by table name."""
    return {name: build() for name, build in silver_builders(bronze, eobs).items()}
