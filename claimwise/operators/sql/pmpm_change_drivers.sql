-- Utilization and unit-cost effects on each category's PMPM against the latest earlier month with claims.
WITH months AS (
    SELECT service_month, max(member_months) AS mm, lag(service_month) OVER (ORDER BY service_month) AS before
    FROM clean_claims GROUP BY 1
),
costs AS (
    SELECT service_month, service_category, count(*) AS n, sum(paid_amount)::DOUBLE AS paid FROM clean_claims GROUP BY 1, 2
),
pairs AS (
    SELECT DISTINCT m.service_month, m.before, c.service_category
    FROM months m JOIN costs c ON c.service_month IN (m.service_month, m.before) WHERE m.before IS NOT NULL
),
rates AS (
    SELECT p.service_month, p.service_category,
           coalesce(a.n, 0) / nullif(ma.mm, 0)::DOUBLE AS u1, coalesce(b.n, 0) / nullif(mb.mm, 0)::DOUBLE AS u0,
           coalesce(a.paid / a.n, b.paid / b.n) AS c1, coalesce(b.paid / b.n, a.paid / a.n) AS c0
    FROM pairs p
    JOIN months ma ON ma.service_month = p.service_month
    JOIN months mb ON mb.service_month = p.before
    LEFT JOIN costs a ON a.service_month = p.service_month AND a.service_category IS NOT DISTINCT FROM p.service_category
    LEFT JOIN costs b ON b.service_month = p.before AND b.service_category IS NOT DISTINCT FROM p.service_category
)
SELECT service_month, service_category, u0 * c0 AS prior_pmpm, u1 * c1 AS pmpm,
       (u1 - u0) * (c0 + c1) / 2 AS utilization_effect, (c1 - c0) * (u0 + u1) / 2 AS unit_cost_effect
FROM rates
