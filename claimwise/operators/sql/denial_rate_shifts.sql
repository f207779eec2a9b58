-- Monthly denial rates against the twelve calendar months before, per value of four dimensions.
WITH long AS (
    SELECT 'provider_id' AS dimension, provider_id AS v, service_month AS m, denial_flag AS d, billed_amount AS b FROM clean_claims
    UNION ALL SELECT 'payer', payer, service_month, denial_flag, billed_amount FROM clean_claims
    UNION ALL SELECT 'service_category', service_category, service_month, denial_flag, billed_amount FROM clean_claims
    UNION ALL SELECT 'procedure_code', procedure_code, service_month, denial_flag, billed_amount FROM clean_claims
),
monthly AS (
    SELECT dimension, v, m, count(*) AS n, sum(d) AS d, coalesce(sum(b) FILTER (d = 1), 0)::DOUBLE AS billed FROM long GROUP BY 1, 2, 3
),
based AS (
    SELECT a.dimension, a.v, a.m, a.n AS n1, a.d AS d1, a.billed, sum(b.n) AS n0, sum(b.d) AS d0
    FROM monthly a JOIN monthly b ON a.dimension = b.dimension AND a.v IS NOT DISTINCT FROM b.v
        AND b.m < a.m AND b.m >= a.m - INTERVAL 12 MONTH
    GROUP BY ALL HAVING n1 >= 10 AND sum(b.n) >= 10
),
rates AS (SELECT *, d1 / n1::DOUBLE AS r1, d0 / n0::DOUBLE AS r0, (d1 + d0) / (n1 + n0)::DOUBLE AS p FROM based)
SELECT dimension, v AS dimension_value, m AS service_month, n1::BIGINT AS claims, n0::BIGINT AS base_claims, r1 AS denial_rate,
       r0 AS base_denial_rate, CASE WHEN p IN (0, 1) THEN 0 ELSE (r1 - r0) / sqrt(p * (1 - p) * (1.0 / n1 + 1.0 / n0)) END AS z_score,
       z_score > 2 AS abnormal, billed AS denied_billed
FROM rates
