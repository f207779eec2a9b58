-- Paid cost per provider against the mean cost of claims of the same category, diagnosis group and payer.
WITH claims AS (
    SELECT provider_id, paid_amount::DOUBLE AS paid, service_category, payer,
           nullif(split_part(upper(regexp_replace(diagnosis_code, '^\s+|\s+$', '', 'g')), '.', 1), '') AS dx
    FROM clean_claims
),
expected AS (
    SELECT *, avg(paid) OVER (PARTITION BY service_category, dx, payer) AS peer FROM claims
)
SELECT provider_id, count(*) AS total_claims, sum(paid) AS total_paid, sum(peer) AS expected_paid,
       sum(paid) / nullif(sum(peer), 0) AS cost_index,
       sum(peer) / count(*) / nullif((SELECT avg(paid) FROM claims), 0) AS case_mix_index
FROM expected GROUP BY 1
