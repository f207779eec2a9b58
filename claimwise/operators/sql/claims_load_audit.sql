-- Rows and lines of each extract file by outcome; a line is kept if clean_claims has it as its claim's first delivery.
WITH lines AS (
    SELECT *, count(*) AS copies FROM claims_raw GROUP BY ALL
),
judged AS (
    SELECT *,
        CASE WHEN trim(coalesce(claim_id, ''), E' \t\n\r') = '' OR trim(coalesce(member_id, ''), E' \t\n\r') = ''
                  OR trim(coalesce(provider_id, ''), E' \t\n\r') = '' THEN 'missing_key'
             WHEN NOT regexp_full_match(trim(coalesce(service_date, ''), E' \t\n\r'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  OR try_strptime(trim(service_date, E' \t\n\r'), '%Y-%m-%d') IS NULL THEN 'bad_service_date' END AS rejected
    FROM lines
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY claim_id, rejected IS NULL ORDER BY source_file, line_no) AS place FROM judged
),
outcomes AS (
    SELECT *, coalesce(rejected, CASE WHEN place = 1 THEN 'kept' ELSE 'resubmitted' END) AS outcome,
        len(list_filter([billed_amount, allowed_amount, paid_amount, member_responsibility, medicare_benchmark_amount],
            lambda x: x IS NULL OR NOT regexp_full_match(trim(x, E' \t\n\r'), '[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) AS bad
    FROM placed
)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS delivered_rows, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (outcome = 'missing_key') AS missing_key, count(*) FILTER (outcome = 'bad_service_date') AS bad_service_date,
       count(*) FILTER (outcome = 'resubmitted') AS resubmitted, count(*) FILTER (outcome = 'kept') AS kept,
       count(*) FILTER (outcome = 'kept' AND bad > 0) AS repaired
FROM outcomes GROUP BY 1
