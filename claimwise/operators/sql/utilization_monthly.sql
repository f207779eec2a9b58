-- Chart figures per month: summed visit rates, unweighted mean cost per visit, summed PMPM (DuckDB dialect).
-- Expects a relation named utilization_summary (see utilization_summary.sql).
SELECT
    service_month,
    sum(visits_per_1000_members) AS visits_per_1000_members,
    avg(cost_per_visit) AS cost_per_visit,
    sum(pmpm) AS pmpm
FROM utilization_summary
GROUP BY service_month
