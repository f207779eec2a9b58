-- Clean claims from the raw extract rows (DuckDB dialect): one row per claim_id, first delivery wins.
WITH scanned AS (
    SELECT
        *,
        regexp_replace(service_date, '^\s+|\s+$', '', 'g') AS _sd,
        regexp_replace(paid_date, '^\s+|\s+$', '', 'g') AS _pd
    FROM claims_raw
),
parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(_sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(_sd, '%Y-%m-%d') AS DATE) END AS sdate,
        CASE WHEN regexp_full_match(_pd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(_pd, '%Y-%m-%d') AS DATE) END AS pdate
    FROM scanned
),
usable AS (
    SELECT *
    FROM parsed
    WHERE claim_id IS NOT NULL AND regexp_replace(claim_id, '^\s+|\s+$', '', 'g') <> ''
      AND member_id IS NOT NULL AND regexp_replace(member_id, '^\s+|\s+$', '', 'g') <> ''
      AND provider_id IS NOT NULL AND regexp_replace(provider_id, '^\s+|\s+$', '', 'g') <> ''
      AND sdate IS NOT NULL
),
firsts AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY source_file, line_no) = 1
),
typed AS (
    SELECT
        claim_id, member_id, provider_id, provider_name, sdate AS service_date, pdate AS paid_date,
        diagnosis_code, procedure_code, service_category, region, payer,
        greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(billed_amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(regexp_replace(billed_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(18,2)) END, 0), 0)::DECIMAL(18,2) AS billed,
        greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(allowed_amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(regexp_replace(allowed_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(18,2)) END, 0), 0)::DECIMAL(18,2) AS allowed,
        greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(paid_amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(regexp_replace(paid_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(18,2)) END, 0), 0)::DECIMAL(18,2) AS paid,
        greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(member_responsibility, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(regexp_replace(member_responsibility, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(18,2)) END, 0), 0)::DECIMAL(18,2) AS member_responsibility,
        greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(medicare_benchmark_amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(regexp_replace(medicare_benchmark_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(18,2)) END, 0), 0)::DECIMAL(18,2) AS medicare_benchmark_amount,
        CAST(greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(member_months, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(member_months, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0), 0) AS BIGINT) AS member_months,
        CAST(least(greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(denial_flag, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(denial_flag, '^\s+|\s+$', '', 'g') AS BIGINT) END, 0), 0), 1) AS INTEGER) AS denial_flag
    FROM firsts
)
SELECT
    claim_id, member_id, provider_id, provider_name, service_date, paid_date,
    CAST(date_trunc('month', service_date) AS DATE) AS service_month,
    CAST(date_trunc('month', paid_date) AS DATE) AS paid_month,
    diagnosis_code, procedure_code, service_category, region, payer,
    billed AS billed_amount,
    least(allowed, billed) AS allowed_amount,
    least(CASE WHEN denial_flag = 1 THEN 0 ELSE paid END, least(allowed, billed))::DECIMAL(18,2) AS paid_amount,
    member_responsibility,
    denial_flag,
    CAST(1 - denial_flag AS INTEGER) AS is_paid_claim,
    CAST(1 AS INTEGER) AS claim_count,
    member_months,
    medicare_benchmark_amount
FROM typed
