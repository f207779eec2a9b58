-- Known, estimated and eventual cost per service month from the run-off of payments.
WITH dated AS (
    SELECT service_month, datediff('month', service_month, paid_month) AS lag, paid_amount
    FROM clean_claims WHERE paid_month >= service_month
),
months AS (
    SELECT service_month, datediff('month', service_month, (SELECT max(service_month) FROM dated)) AS age,
           sum(paid_amount) AS eventual
    FROM dated GROUP BY 1
),
triangle AS (
    SELECT m.service_month, m.age, k.lag,
           (SELECT coalesce(sum(d.paid_amount), 0) FROM dated d WHERE d.service_month = m.service_month AND d.lag <= k.lag) AS known
    FROM months m JOIN (SELECT unnest(range(0, (SELECT max(age) + 1 FROM months))) AS lag) k ON k.lag <= m.age
),
factors AS (
    SELECT a.lag, coalesce(sum(b.known)::DOUBLE / nullif(sum(a.known), 0)::DOUBLE, 1.0) AS factor
    FROM triangle a JOIN triangle b ON a.service_month = b.service_month AND b.lag = a.lag + 1
    GROUP BY 1
)
SELECT t.service_month, CAST(t.age AS INTEGER) AS age_months, t.known::DOUBLE AS known_paid,
       coalesce((SELECT product(factor) FROM factors f WHERE f.lag >= t.age), 1.0) AS development_factor,
       t.known::DOUBLE * coalesce((SELECT product(factor) FROM factors f WHERE f.lag >= t.age), 1.0) AS estimated_paid,
       m.eventual::DOUBLE AS eventual_paid
FROM triangle t JOIN months m USING (service_month) WHERE t.lag = t.age
