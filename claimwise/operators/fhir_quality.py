"""Data quality checks, completeness, summaries, reconciliations and manifests over Bronze/Silver/Gold.

Every result is a DataFrame built from lazy conditional aggregates; nothing is
collected to the driver to be rebuilt. Long-form summaries use (metric, key,
value) rows so that any number of keys fits one schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions.fhir_codes import SUPPORTED_CLAIM_TYPES
from claimwise.functions.parse import month_text, with_scalar
from claimwise.functions.ranking import observed_quantile_rows

STRUCTURAL = "structural_error"
COMPLETENESS = "completeness_warning"
UNSUPPORTED = "unsupported_mapping"

QUALITY_COLUMNS = ["check_name", "table_name", "record_count", "failure_count", "failure_percentage", "severity", "details"]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _check(name: str, table: str, severity: str, details: str, df: DataFrame, failures: Column) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("record_count"), failures.cast("bigint").alias("failure_count"))
    return agg.select(
        F.lit(name).alias("check_name"),
        F.lit(table).alias("table_name"),
        F.col("record_count").cast("bigint").alias("record_count"),
        F.coalesce(F.col("failure_count"), F.lit(0)).cast("bigint").alias("failure_count"),
        F.coalesce(F.try_divide(F.col("failure_count").cast("double"), F.col("record_count").cast("double")), F.lit(0.0)).alias(
            "failure_percentage"
        ),
        F.lit(severity).alias("severity"),
        F.lit(details).alias("details"),
    )


def _duplicate_ids(name: str, table: str, df: DataFrame, id_col: str) -> DataFrame:
    dup = (
        df.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("_dups"))
    )
    both = with_scalar(df.agg(F.count(F.lit(1)).alias("record_count")), "_dups", dup)
    return both.select(
        F.lit(name).alias("check_name"),
        F.lit(table).alias("table_name"),
        F.col("record_count").cast("bigint").alias("record_count"),
        F.col("_dups").cast("bigint").alias("failure_count"),
        F.coalesce(F.try_divide(F.col("_dups").cast("double"), F.col("record_count").cast("double")), F.lit(0.0)).alias(
            "failure_percentage"
        ),
        F.lit(STRUCTURAL).alias("severity"),
        F.lit(f"non-NULL {id_col} values seen more than once").alias("details"),
    )


def _marked(df: DataFrame, keys: DataFrame, on: list[str], flag: str) -> DataFrame:
    """``df`` with boolean ``flag`` telling whether its key appears in ``keys`` (a semi-join marker)."""
    marks = keys.select(*on).distinct().withColumn(flag, F.lit(True))
    return df.join(marks, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def quality_checks(silver: dict[str, DataFrame]) -> DataFrame:
    """The fourteen structural, completeness and mapping checks over the Silver tables."""
    header = silver["claim_header"]
    line = silver["claim_line"]
    fin = silver["claim_line_financial"]
    dx = silver["claim_diagnosis"]
    header_ids = header.select("eob_id")
    lines_marked = _marked(_marked(line, header_ids, ["eob_id"], "_has_eob"), fin, ["eob_id", "line_number"], "_has_fin")
    header_marked = _marked(header, silver["claim_provider"], ["eob_id"], "_has_provider")
    dx_marked = _marked(dx, header_ids, ["eob_id"], "_has_eob")
    checks = [
        _duplicate_ids("duplicate_patient_ids", "patient", silver["patient"], "patient_id"),
        _duplicate_ids("duplicate_coverage_ids", "coverage", silver["coverage"], "coverage_id"),
        _duplicate_ids("duplicate_eob_ids", "claim_header", header, "eob_id"),
        _check(
            "missing_patient_references", "claim_header", STRUCTURAL, "patient_id is NULL or empty", header,
            F.count_if(F.col("patient_id").isNull() | (F.col("patient_id") == "")),
        ),
        _check("missing_claim_types", "claim_header", STRUCTURAL, "claim_type_code is NULL", header,
               F.count_if(F.col("claim_type_code").isNull())),
        _check("invalid_service_periods", "claim_header", STRUCTURAL, "service_end before service_start", header,
               F.count_if(F.col("service_end") < F.col("service_start"))),
        _check("missing_service_codes", "claim_line", COMPLETENESS, "service_code is NULL", line,
               F.count_if(F.col("service_code").isNull())),
        _check("negative_financial_values", "claim_line_financial", STRUCTURAL, "amount below zero", fin,
               F.count_if(F.col("amount") < 0)),
        _check("claim_line_without_matching_eob", "claim_line", STRUCTURAL, "eob_id absent from claim_header",
               lines_marked, F.count_if(~F.col("_has_eob"))),
        _check("diagnosis_without_matching_eob", "claim_diagnosis", STRUCTURAL, "eob_id absent from claim_header",
               dx_marked, F.count_if(~F.col("_has_eob"))),
        _check("unknown_adjudication_codes", "claim_line_financial", UNSUPPORTED, "adjudication code outside the code map",
               fin, F.count_if(F.col("mapping_status") == "unsupported")),
        _check("claim_lines_without_any_financial_data", "claim_line", COMPLETENESS,
               "no adjudication row for the line", lines_marked, F.count_if(~F.col("_has_fin"))),
        _check("missing_provider_attribution", "claim_header", COMPLETENESS, "no claim_provider row for the EOB",
               header_marked, F.count_if(~F.col("_has_provider"))),
        _check("unsupported_claim_types", "claim_header", UNSUPPORTED, "claim type outside PDE, CARRIER, OUTPATIENT",
               header, F.count_if(F.col("claim_type_code").isNotNull() & ~F.col("claim_type_code").isin(*SUPPORTED_CLAIM_TYPES))),
    ]
    return union_all(checks)


def _long(df: DataFrame, keys: list[str], resource_type: str, metrics: list[tuple[str, str]], denominator: str) -> DataFrame:
    rows = F.explode(
        F.array(*[F.struct(F.lit(name).alias("metric_name"), F.col(col).alias("numerator")) for name, col in metrics])
    ).alias("_m")
    out = df.select(*keys, F.col(denominator).alias("denominator"), rows)
    return out.select(
        F.lit(resource_type).alias("resource_type"),
        *keys,
        "_m.metric_name",
        F.col("_m.numerator").cast("bigint").alias("numerator"),
        F.col("denominator").cast("bigint").alias("denominator"),
    )


def completeness_summary(silver: dict[str, DataFrame], quality: DataFrame) -> DataFrame:
    """Completeness fractions per claim type for EOBs, lines and adjudications, plus the duplicate rate."""
    header = _marked(silver["claim_header"], silver["claim_provider"], ["eob_id"], "_has_provider")
    eob = header.groupBy("claim_type_code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("patient_id").isNotNull()).alias("_patient"),
        F.count_if(F.col("diagnosis_count") > 0).alias("_dx"),
        F.count_if(F.col("service_end") >= F.col("service_start")).alias("_period"),
        F.count_if(F.col("_has_provider")).alias("_provider"),
    )
    lines = _marked(silver["claim_line"], silver["claim_line_financial"], ["eob_id", "line_number"], "_has_fin")
    line = lines.groupBy("claim_type_code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("service_code").isNotNull()).alias("_code"),
        F.count_if(F.col("_has_fin")).alias("_fin"),
        F.count_if(F.col("submitted_amount").isNotNull()).alias("_sub"),
        F.count_if(F.col("allowed_amount").isNotNull()).alias("_all"),
        F.count_if(F.col("provider_paid_amount").isNotNull()).alias("_pp"),
        F.count_if(F.col("covered_paid_amount").isNotNull()).alias("_cp"),
    )
    fin = silver["claim_line_financial"].groupBy("claim_type_code").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("mapping_status") == "unsupported").alias("_unsup")
    )
    parts = [
        _long(eob, ["claim_type_code"], "ExplanationOfBenefit", [
            ("EOBs with patient reference", "_patient"),
            ("EOBs with diagnoses", "_dx"),
            ("valid service period rate", "_period"),
            ("EOBs with provider attribution", "_provider"),
        ], "_n"),
        _long(line, ["claim_type_code"], "ExplanationOfBenefit.item", [
            ("claim lines with service codes", "_code"),
            ("claim lines with any financial data", "_fin"),
            ("claim lines with submitted amount", "_sub"),
            ("claim lines with allowed amount", "_all"),
            ("claim lines with provider paid amount", "_pp"),
            ("claim lines with covered paid amount", "_cp"),
        ], "_n"),
        _long(fin, ["claim_type_code"], "ExplanationOfBenefit.item.adjudication", [
            ("unsupported financial code rate", "_unsup"),
        ], "_n"),
    ]
    dup = quality.where(F.col("check_name").startswith("duplicate_")).agg(
        F.coalesce(F.sum("failure_count"), F.lit(0)).alias("numerator"),
        F.coalesce(F.sum("record_count"), F.lit(0)).alias("denominator"),
    ).select(
        F.lit("FHIR resources").alias("resource_type"),
        F.lit("ALL").alias("claim_type_code"),
        F.lit("duplicate resource rate").alias("metric_name"),
        F.col("numerator").cast("bigint"),
        F.col("denominator").cast("bigint"),
    )
    out = union_all(parts + [dup])
    return out.withColumn(
        "percentage",
        F.coalesce(F.try_divide(F.col("numerator").cast("double"), F.col("denominator").cast("double")), F.lit(0.0)),
    )


def header_type_counts(header: DataFrame) -> DataFrame:
    """Per claim type: claims, declared lines and diagnoses from the headers."""
    return header.groupBy("claim_type_code").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.coalesce(F.sum("line_item_count"), F.lit(0)).cast("bigint").alias("declared_line_count"),
        F.coalesce(F.sum("diagnosis_count"), F.lit(0)).cast("bigint").alias("diagnosis_count"),
    )


def _metric(metric: str, key: str | Column, value: Column, df: DataFrame, value_type: str = "string") -> DataFrame:
    k = F.lit(key) if isinstance(key, str) else key
    return df.select(F.lit(metric).alias("metric"), k.cast("string").alias("key"), value.cast(value_type).alias("value"))


def _count_text(df: DataFrame) -> Column:
    return F.count(F.lit(1)).cast("bigint").cast("string")


def silver_summary(bronze: DataFrame, silver: dict[str, DataFrame]) -> DataFrame:
    """Silver build summary in long form: table rows, unknown codes, type mix, date range, reconciliation."""
    parts = [
        _metric("table_rows", name, F.col("v"), df.agg(F.count(F.lit(1)).cast("bigint").alias("v")))
        for name, df in silver.items()
    ]
    fin = silver["claim_line_financial"]
    parts.append(_metric("unknown_adjudication_codes", "", F.col("v"),
                         fin.where(F.col("mapping_status") == "unsupported").agg(F.countDistinct("adjudication_code").alias("v"))))
    header = silver["claim_header"]
    types = header.groupBy("claim_type_code").agg(F.count(F.lit(1)).alias("v"))
    parts.append(_metric("claim_type_count", F.coalesce(F.col("claim_type_code"), F.lit("missing")), F.col("v"), types))
    dates = silver["claim_line"].agg(F.min("service_date").alias("lo"), F.max("service_date").alias("hi"))
    parts.append(_metric("service_date_min", "", month_text("lo"), dates))
    parts.append(_metric("service_date_max", "", month_text("hi"), dates))
    eobs = bronze.where(F.col("valid_resource") & (F.col("resource_type") == "ExplanationOfBenefit"))
    parts.append(_metric("bronze_eobs", "", F.col("v"), eobs.agg(F.count(F.lit(1)).alias("v"))))
    parts.append(_metric("declared_lines", "", F.col("v"), header.agg(F.coalesce(F.sum("line_item_count"), F.lit(0)).alias("v"))))
    parts.append(_metric("actual_lines", "", F.col("v"), silver["claim_line"].agg(F.count(F.lit(1)).alias("v"))))
    return union_all(parts)


def _rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("v"))


def _side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row (l, r) from two one-row, one-column (``v``) aggregates."""
    return with_scalar(left.select(F.col("v").alias("l")), "r", right.select("v"))


def _pair_check(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Two one-row counts as (check_name, left_count, right_count, passed); NULL counts as 0."""
    both = _side_by_side(left, right)
    l_ = F.coalesce(F.col("l"), F.lit(0)).cast("bigint")
    r_ = F.coalesce(F.col("r"), F.lit(0)).cast("bigint")
    return both.select(F.lit(name).alias("check_name"), l_.alias("left_count"), r_.alias("right_count"), (l_ == r_).alias("passed"))


def gold_reconciliation(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """Five checks that Gold accounts for exactly the Silver claims, lines, adjudications, services and providers."""
    line = silver["claim_line"]
    cts = gold["claim_type_summary"]
    line_types = line.select("eob_id", "patient_id", "claim_type_code").distinct()
    groups = (
        silver["claim_provider"]
        .join(line_types, ["eob_id", "patient_id"], "left")
        .select("provider_identifier", "provider_reference", "provider_role_code", "provider_role_display",
                "provider_source", "claim_type_code")
        .distinct()
    )
    return union_all([
        _pair_check("claims", line.agg(F.countDistinct("eob_id").alias("v")), cts.agg(F.sum("claim_count").alias("v"))),
        _pair_check("lines", _rows(line), cts.agg(F.sum("claim_line_count").alias("v"))),
        _pair_check("adjudications", _rows(silver["claim_line_financial"]),
                    gold["financial_components"].agg(F.sum("record_count").alias("v"))),
        _pair_check("service_lines", _rows(line), gold["service_costs"].agg(F.sum("service_count").alias("v"))),
        _pair_check("provider_groups", _rows(groups), _rows(gold["provider_reimbursement"])),
    ])


def population_reconciliation(bronze: DataFrame, silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """Seven population checks from Bronze to Gold, plus PMPM rows with a denominator."""
    valid = bronze.where(F.col("valid_resource"))
    months = gold["member_months"]
    pmpm_members = gold["member_months"].groupBy("coverage_month").agg(F.countDistinct("patient_id").alias("_n"))
    costed = gold["claim_cost_basis"] if "claim_cost_basis" in gold else gold["high_cost_claims"]
    spend_left = gold["spending_concentration"].agg(F.sum("total_cost_basis").alias("v"))
    spend_right = costed.where(F.col("cost_basis_amount").isNotNull()).agg(F.sum("cost_basis_amount").alias("v"))
    exact = [
        ("patients", _rows(valid.where(F.col("resource_type") == "Patient")), _rows(silver["patient"])),
        ("eobs", _rows(valid.where(F.col("resource_type") == "ExplanationOfBenefit")), _rows(silver["claim_header"])),
        ("lines", silver["claim_header"].agg(F.coalesce(F.sum("line_item_count"), F.lit(0)).alias("v")), _rows(silver["claim_line"])),
        ("adjudications", _rows(silver["claim_line_financial"]), gold["financial_components"].agg(F.sum("record_count").alias("v"))),
        ("services", _rows(silver["claim_line"]), gold["service_costs"].agg(F.sum("service_count").alias("v"))),
        ("member_months", _rows(months.select("patient_id", "coverage_month").distinct()),
         pmpm_members.agg(F.sum("_n").alias("v"))),
    ]
    parts = []
    for name, left, right in exact:
        both = _side_by_side(left, right)
        parts.append(both.select(
            F.lit(name).alias("check_name"),
            F.coalesce(F.col("l"), F.lit(0)).cast("double").alias("left_value"),
            F.coalesce(F.col("r"), F.lit(0)).cast("double").alias("right_value"),
            (F.coalesce(F.col("l"), F.lit(0)) == F.coalesce(F.col("r"), F.lit(0))).alias("passed"),
        ))
    both = _side_by_side(spend_left, spend_right)
    parts.append(both.select(
        F.lit("patient_spend").alias("check_name"),
        F.coalesce(F.col("l"), F.lit(0.0)).cast("double").alias("left_value"),
        F.coalesce(F.col("r"), F.lit(0.0)).cast("double").alias("right_value"),
        (F.abs(F.coalesce(F.col("l"), F.lit(0.0)) - F.coalesce(F.col("r"), F.lit(0.0))) <= 0.01).alias("passed"),
    ))
    with_denominator = gold["pmpm_summary"].agg(F.count_if(F.col("member_months") > 0).cast("double").alias("v"))
    parts.append(with_denominator.select(
        F.lit("pmpm_rows_with_denominator").alias("check_name"),
        F.col("v").alias("left_value"),
        F.col("v").alias("right_value"),
        F.lit(True).alias("passed"),
    ))
    return union_all(parts)


def dataset_manifest(
    bronze: DataFrame, silver: dict[str, DataFrame], gold: dict[str, DataFrame], audit: DataFrame, extraction_failures: int = 0
) -> DataFrame:
    """Entity counts, date range, duplicate keys, Gold row counts and provenance, type and code-system mixes."""
    parts = [
        _metric("entity_count", name, F.col("v"), _rows(silver[name]))
        for name in ["patient", "coverage", "claim_header", "claim_line", "claim_line_financial"]
    ]
    dates = silver["claim_line"].agg(F.min("service_date").alias("lo"), F.max("service_date").alias("hi"))
    parts.append(_metric("service_date_min", "", month_text("lo"), dates))
    parts.append(_metric("service_date_max", "", month_text("hi"), dates))
    parts.append(_metric("duplicate_keys", "", F.col("duplicate_keys"), audit))
    parts += [_metric("gold_rows", name, F.col("v"), _rows(df)) for name, df in gold.items()]
    prov = bronze.where(F.col("valid_resource")).groupBy(
        F.coalesce(F.col("provenance_classification"), F.lit("unclassified")).alias("k")
    ).agg(F.count(F.lit(1)).alias("v"))
    parts.append(_metric("provenance_mix", F.col("k"), F.col("v"), prov))
    types = silver["claim_header"].groupBy(F.coalesce(F.col("claim_type_code"), F.lit("missing")).alias("k")).agg(
        F.count(F.lit(1)).alias("v")
    )
    parts.append(_metric("claim_type_mix", F.col("k"), F.col("v"), types))
    systems = silver["claim_line"].groupBy(F.coalesce(F.col("service_code_system"), F.lit("missing")).alias("k")).agg(
        F.count(F.lit(1)).alias("v")
    )
    parts.append(_metric("code_system_mix", F.col("k"), F.col("v"), systems))
    parts.append(_metric("extraction_failures", "", F.lit(extraction_failures), _rows(silver["patient"])))
    return union_all(parts)


def beneficiary_manifest(silver: dict[str, DataFrame]) -> DataFrame:
    """One row per patient, with or without claims: coverage, EOB and line counts, types, dates, provenance."""
    cov = silver["coverage"]
    cov_counts = cov.groupBy("patient_id").agg(F.count(F.lit(1)).alias("coverage_count"))
    cov_prov = cov.groupBy("patient_id").agg(
        F.min_by("source_dataset", F.when(F.col("source_dataset").isNotNull(), F.col("coverage_id"))).alias("source_dataset"),
        F.min_by("provenance_classification", F.when(F.col("provenance_classification").isNotNull(), F.col("coverage_id"))).alias(
            "source_type"
        ),
    )
    header = silver["claim_header"].groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("eob_count"),
        F.array_join(F.array_sort(F.collect_set("claim_type_code")), "|").alias("claim_types"),
        F.min("service_start").alias("service_date_min"),
        F.max("service_end").alias("service_date_max"),
    )
    lines = silver["claim_line"].groupBy("patient_id").agg(F.count(F.lit(1)).alias("claim_line_count"))
    from claimwise.operators.fhir_gold import null_safe_join

    df = silver["patient"].select("patient_id")
    for part in (cov_counts, cov_prov, header, lines):
        df = null_safe_join(df, part, ["patient_id"])
    return df.select(
        F.col("patient_id").alias("beneficiary_alias"),
        F.lit(1).alias("patient_resource_count"),
        F.coalesce("coverage_count", F.lit(0)).cast("bigint").alias("coverage_count"),
        F.coalesce("eob_count", F.lit(0)).cast("bigint").alias("eob_count"),
        F.coalesce("claim_line_count", F.lit(0)).cast("bigint").alias("claim_line_count"),
        F.coalesce("claim_types", F.lit("")).alias("claim_types"),
        "service_date_min",
        "service_date_max",
        "source_dataset",
        "source_type",
        F.lit("completed").alias("extraction_status"),
    )


POOLED_METRICS = [
    "EOBs with patient reference",
    "EOBs with provider attribution",
    "claim lines with service codes",
    "claim lines with any financial data",
]


def gold_summary(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """Gold run summary in long form with double values."""
    parts = [_metric("rows", name, F.col("v"), _rows(df), "double") for name, df in {**silver, **gold}.items()]
    types = silver["claim_header"].groupBy(F.coalesce(F.col("claim_type_code"), F.lit("missing")).alias("k")).agg(
        F.count(F.lit(1)).alias("v")
    )
    parts.append(_metric("claim_type_count", F.col("k"), F.col("v"), types, "double"))
    line = silver["claim_line"]
    parts.append(_metric("distinct_service_codes", "", F.col("v"), line.agg(F.countDistinct("service_code").alias("v")), "double"))
    dates = line.agg(F.min("service_date").alias("lo"), F.max("service_date").alias("hi"))
    epoch = F.lit("1970-01-01").cast("date")
    parts.append(_metric("service_date_min", "", F.datediff("lo", epoch), dates, "double"))
    parts.append(_metric("service_date_max", "", F.datediff("hi", epoch), dates, "double"))
    parts.append(_metric("high_cost_claims", "", F.col("v"),
                         gold["high_cost_claims"].agg(F.count_if(F.col("high_cost_flag")).alias("v")), "double"))
    parts.append(_metric("unsupported_adjudications", "", F.col("v"),
                         silver["claim_line_financial"].agg(F.count_if(F.col("mapping_status") == "unsupported").alias("v")),
                         "double"))
    comp = gold["completeness_summary"]
    pooled = comp.where(F.col("metric_name").isin(*POOLED_METRICS)).groupBy("metric_name").agg(
        F.coalesce(F.try_divide(F.sum("numerator").cast("double"), F.sum("denominator").cast("double")), F.lit(0.0)).alias("v")
    )
    names = silver["claim_header"].sparkSession.createDataFrame([(m,) for m in POOLED_METRICS], "metric_name string")
    pooled = names.join(pooled, "metric_name", "left").select("metric_name", F.coalesce("v", F.lit(0.0)).alias("v"))
    parts.append(_metric("pooled_rate", F.col("metric_name"), F.col("v"), pooled, "double"))
    cts = gold["claim_type_summary"]
    total_cols = [c for c in cts.columns if c.startswith("total_") and c.endswith("_amount")]
    long = cts.select(
        "claim_type_code",
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in total_cols])).alias("_t"),
    )
    parts.append(_metric("type_total", F.concat_ws("|", F.coalesce(F.col("claim_type_code"), F.lit("missing")), F.col("_t.c")),
                         F.col("_t.v"), long, "double"))
    return union_all(parts)


def population_statistics(gold: dict[str, DataFrame]) -> DataFrame:
    """Spend, utilization, member-month, high-cost and pooled-quality statistics in long form."""
    spend = gold["spending_concentration"]
    util = gold["patient_utilization"]
    parts = []

    def one(metric: str, value_df: DataFrame) -> None:
        parts.append(value_df.select(F.lit(metric).alias("metric"), F.lit("").alias("key"), F.coalesce(F.col("v").cast("double"), F.lit(0.0)).alias("value")))

    def quantiles(prefix: str, df: DataFrame, col: str, qs: dict[str, float]) -> None:
        rows = observed_quantile_rows(df, col, list(qs.values()))
        for name, q in qs.items():
            one(f"{prefix}_{name}", rows.where(F.col("q") == float(q)).agg(F.max("value").alias("v")))

    one("spend_mean", spend.agg(F.avg("total_cost_basis").alias("v")))
    quantiles("spend", spend, "total_cost_basis", {"p50": 0.5, "p90": 0.9, "p95": 0.95})
    one("top_10_share", spend.agg(F.max(F.when(F.col("top_10_pct_flag"), F.col("cumulative_spend_share"))).alias("v")))
    one("top_20_share", spend.agg(F.max(F.when(F.col("top_20_pct_flag"), F.col("cumulative_spend_share"))).alias("v")))
    one("claims_mean", util.agg(F.avg("claim_count").alias("v")))
    quantiles("claims", util, "claim_count", {"p50": 0.5, "p90": 0.9})
    one("lines_mean", util.agg(F.avg("claim_line_count").alias("v")))
    one("services_mean", util.agg(F.avg("unique_service_count").alias("v")))
    one("providers_mean", util.agg(F.avg("unique_provider_count").alias("v")))
    p90 = observed_quantile_rows(util, "claim_count", [0.9]).agg(F.max("value"))
    high = with_scalar(util, "_p90", p90).agg(F.count_if(F.col("claim_count") >= F.col("_p90")).alias("v"))
    one("high_utilizers", high)
    share = _side_by_side(high, spend.agg(F.count(F.lit(1)).alias("v")))
    one("high_utilizer_share", share.select(F.try_divide(F.col("l").cast("double"), F.col("r").cast("double")).alias("v")))
    one("member_months", gold["member_months"].select("patient_id", "coverage_month").distinct().agg(F.count(F.lit(1)).alias("v")))
    hc = gold["high_cost_claims"]
    one("high_cost_claims", hc.agg(F.count_if(F.col("high_cost_flag")).alias("v")))
    one("high_cost_rate", hc.agg(F.try_divide(F.count_if(F.col("high_cost_flag")).cast("double"), F.count(F.lit(1)).cast("double")).alias("v")))
    by_type = hc.where(F.col("high_cost_flag")).groupBy("claim_type_code").agg(F.count(F.lit(1)).cast("double").alias("value"))
    parts.append(by_type.select(F.lit("high_cost_by_type").alias("metric"), F.coalesce(F.col("claim_type_code"), F.lit("missing")).alias("key"), "value"))
    pooled = gold["completeness_summary"].groupBy("metric_name").agg(
        F.coalesce(F.try_divide(F.sum("numerator").cast("double"), F.sum("denominator").cast("double")), F.lit(0.0)).alias("value")
    )
    parts.append(pooled.select(F.lit("pooled_quality").alias("metric"), F.col("metric_name").alias("key"), "value"))
    return union_all(parts)
