-- Thirty-day readmissions after inpatient stays, per provider that billed the stay first.
WITH inpatient AS (
    SELECT member_id, provider_id, claim_id, service_date, paid_amount,
           coalesce(service_date - lag(service_date) OVER w > 1, true) AS begins
    FROM clean_claims WHERE service_category = 'Inpatient' WINDOW w AS (PARTITION BY member_id ORDER BY service_date, claim_id)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY member_id ORDER BY service_date, claim_id) AS stay FROM inpatient
),
stays AS (
    SELECT member_id, stay, min(service_date) AS first_day, max(service_date) AS last_day, sum(paid_amount) AS paid,
           arg_min(provider_id, (service_date, claim_id)) AS provider_id
    FROM numbered GROUP BY 1, 2
),
followed AS (
    SELECT a.provider_id, b.paid, coalesce(b.first_day - a.last_day <= 30, false) AS readmitted
    FROM stays a LEFT JOIN stays b ON b.member_id = a.member_id AND b.stay = a.stay + 1
    WHERE (SELECT max(service_date) FROM clean_claims) - a.last_day >= 30
)
SELECT provider_id, count(*) AS stays, count(*) FILTER (readmitted) AS readmissions,
       count(*) FILTER (readmitted) / count(*)::DOUBLE AS readmission_rate,
       coalesce(sum(paid) FILTER (readmitted), 0)::DOUBLE AS readmission_paid
FROM followed GROUP BY 1
