-- Plain mean of group benchmark variance percentages per service category (DuckDB dialect).
-- Expects a relation named reimbursement_benchmarking (see reimbursement_benchmarking.sql).
SELECT
    service_category,
    avg(benchmark_variance_pct) AS mean_benchmark_variance_pct,
    CAST(count(*) AS BIGINT) AS groups
FROM reimbursement_benchmarking
GROUP BY service_category
