-- uses: site_stress
WITH regional_sites AS (
    SELECT site.*, coalesce(part.baseline_water_stress, whole.baseline_water_stress, 2.5) AS regional
    FROM site_stress AS site
    LEFT JOIN load_stress_lookup AS whole ON whole.country_code = site.country_code AND whole.region = 'ANY'
    LEFT JOIN load_stress_lookup AS part ON part.country_code = site.country_code AND part.region = site.region
    WHERE symbol IS NOT NULL
)
SELECT symbol,
    sum(regional * weight) / if(sum(weight) = 0, 1e-9, sum(weight)) AS w_stress_weighted,
    sum(if(regional >= 4, weight, 0)) / if(sum(weight) = 0, 1e-9, sum(weight)) AS pct_ops_high_stress,
    sum(stress * weight) / if(sum(weight) = 0, 1e-9, sum(weight)) AS stress_country_first,
    count(*) AS n_sites, count(*) FILTER (regional <> stress) AS n_changed
FROM regional_sites
GROUP BY symbol
