-- The median here is exact. The view's sketch agrees with it for groups of up to a few thousand rows.
-- uses: first_contact_per_enrolment
SELECT if(grouping(brand_name) = 1, 'Others', brand_name) AS brand_name,
       count(*) AS converted_leads,
       ((sum(seconds) + 18 * count(*)) // (36 * count(*)))::BIGINT / 100 AS avg_hours_lead_to_inscricao,
       (quantile_disc(seconds, 0.5) + 18) // 36 / 100 AS median_hours_lead_to_inscricao
FROM (SELECT brand_name, date_sub('second', first_contact_ts, inscricao_ts) AS seconds FROM first_contact_per_enrolment)
GROUP BY ROLLUP (brand_name)
