-- A year's paid claims at the prices of the next fee schedule, per procedure.
WITH prices AS (
    SELECT year, procedure_code, max(benchmark_amount) AS price FROM fee_schedule
    WHERE procedure_code IS NOT NULL AND year IS NOT NULL AND benchmark_amount >= 0 GROUP BY 1, 2
),
years AS (SELECT year, lead(year) OVER (ORDER BY year) AS next_year FROM (SELECT DISTINCT year FROM prices)),
billed AS (
    SELECT year(service_date) AS year, procedure_code, count(*) AS claims FROM clean_claims WHERE denial_flag = 0 GROUP BY 1, 2
)
SELECT b.year::INT AS service_year, b.procedure_code, y.next_year::INT AS next_year, b.claims, p.price, q.price AS next_price,
       (q.price - p.price) / nullif(p.price, 0) AS price_change_pct, b.claims * (q.price - p.price) AS cost_change
FROM billed b JOIN years y ON y.year = b.year AND y.next_year IS NOT NULL
LEFT JOIN prices p ON p.year = b.year AND p.procedure_code = b.procedure_code
LEFT JOIN prices q ON q.year = y.next_year AND q.procedure_code = b.procedure_code
