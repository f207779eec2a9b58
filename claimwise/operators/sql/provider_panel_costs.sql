-- Yearly cost of the members of each provider's panel, at the provider and elsewhere.
WITH visits AS (
    SELECT year(service_date) AS y, member_id, provider_id, count(*) AS n, sum(paid_amount) AS paid
    FROM clean_claims WHERE service_category = 'Professional' GROUP BY 1, 2, 3
),
panel AS (
    SELECT y, member_id, provider_id FROM visits
    QUALIFY row_number() OVER (PARTITION BY y, member_id ORDER BY n DESC, paid DESC, provider_id) = 1
)
SELECT year(c.service_date)::INT AS service_year, p.provider_id, count(DISTINCT c.member_id) AS members,
       sum(paid_amount)::DOUBLE AS panel_paid,
       coalesce(sum(paid_amount) FILTER (c.provider_id IS DISTINCT FROM p.provider_id), 0)::DOUBLE AS outside_paid,
       panel_paid / members AS cost_per_member, outside_paid / nullif(panel_paid, 0) AS outside_share
FROM clean_claims c LEFT JOIN panel p ON p.y = year(c.service_date) AND p.member_id = c.member_id
GROUP BY 1, 2
