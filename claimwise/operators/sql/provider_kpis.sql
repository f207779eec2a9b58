-- Provider financial KPIs per provider and region over priced claims (DuckDB dialect).
-- Expects a relation named priced_claims (see priced_claims.sql).
SELECT
    provider_id,
    provider_name,
    region,
    CAST(count(*) AS BIGINT) AS total_claims,
    CAST(sum(denial_flag) AS BIGINT) AS denied_claims,
    CAST(sum(billed_amount) AS DOUBLE) AS total_billed,
    CAST(sum(allowed_amount) AS DOUBLE) AS total_allowed,
    CAST(sum(paid_amount) AS DOUBLE) AS total_paid,
    CAST(sum(member_responsibility) AS DOUBLE) AS member_responsibility,
    CAST(max(member_months) AS BIGINT) AS member_months,
    CAST(count(DISTINCT member_id) AS BIGINT) AS unique_members,
    CAST(sum(medicare_benchmark_priced) AS DOUBLE) AS medicare_benchmark_total,
    CAST(sum(paid_amount) AS DOUBLE) / count(*) AS average_cost_per_claim,
    CASE WHEN sum(billed_amount) = 0 THEN NULL ELSE CAST(sum(paid_amount) AS DOUBLE) / CAST(sum(billed_amount) AS DOUBLE) END AS reimbursement_rate,
    CASE WHEN sum(billed_amount) = 0 THEN NULL ELSE CAST(sum(allowed_amount) AS DOUBLE) / CAST(sum(billed_amount) AS DOUBLE) END AS allowed_rate,
    CAST(sum(denial_flag) AS DOUBLE) / count(*) AS denial_rate,
    CASE WHEN max(member_months) = 0 THEN NULL ELSE CAST(sum(paid_amount) AS DOUBLE) / max(member_months) END AS pmpm_contribution,
    CAST(sum(allowed_amount) AS DOUBLE) - CAST(sum(medicare_benchmark_priced) AS DOUBLE) AS benchmark_variance_amount,
    CASE WHEN sum(medicare_benchmark_priced) = 0 THEN NULL
         ELSE (CAST(sum(allowed_amount) AS DOUBLE) - CAST(sum(medicare_benchmark_priced) AS DOUBLE)) / CAST(sum(medicare_benchmark_priced) AS DOUBLE) END
         AS benchmark_variance_pct
FROM priced_claims
GROUP BY provider_id, provider_name, region
