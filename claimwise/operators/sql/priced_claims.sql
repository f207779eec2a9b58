-- Clean claims priced by the fee schedule's latest year, then by the service-weighted provider
-- benchmark where a procedure has one (DuckDB dialect). Adds medicare_benchmark_priced.
-- Expects clean_claims and the views fee_schedule and provider_service_prices.
SELECT
    c.*,
    CASE
        WHEN b.avg_allowed IS NOT NULL THEN CAST(b.avg_allowed AS DECIMAL(18,2))
        WHEN f.price IS NOT NULL THEN CAST(f.price AS DECIMAL(18,2))
        ELSE c.medicare_benchmark_amount
    END AS medicare_benchmark_priced
FROM clean_claims c
LEFT JOIN (
    SELECT procedure_code, max(benchmark_amount) AS price
    FROM fee_schedule
    WHERE procedure_code IS NOT NULL AND benchmark_amount IS NOT NULL AND year IS NOT NULL AND benchmark_amount >= 0
      AND year = (SELECT max(year) FROM fee_schedule
                  WHERE procedure_code IS NOT NULL AND benchmark_amount IS NOT NULL AND year IS NOT NULL AND benchmark_amount >= 0)
    GROUP BY procedure_code
) f ON c.procedure_code = f.procedure_code
LEFT JOIN (
    SELECT procedure_code, sum(coalesce(allowed, 0) * w) / sum(w) AS avg_allowed
    FROM (
        SELECT
            regexp_replace(HCPCS_Code, '^\s+|\s+$', '', 'g') AS procedure_code,
            CASE WHEN regexp_full_match(regexp_replace(Total_Services, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN CAST(regexp_replace(Total_Services, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS w,
            CASE WHEN regexp_full_match(regexp_replace(Average_Medicare_Allowed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN CAST(regexp_replace(Average_Medicare_Allowed, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS allowed
        FROM provider_service_prices
    ) p
    WHERE procedure_code IS NOT NULL AND procedure_code <> '' AND w > 0
    GROUP BY procedure_code
) b ON c.procedure_code = b.procedure_code
