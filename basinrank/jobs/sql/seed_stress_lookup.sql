-- uses: load_stress_lookup
WITH seed AS (
    FROM load_stress_lookup WHERE region = 'ANY'
), site_codes AS (
    SELECT DISTINCT country_code FROM sites JOIN country_codes USING (country) WHERE country_code IS NOT NULL
)
SELECT country_code, 'ANY' AS region, coalesce(seed.baseline_water_stress, 2.5) AS baseline_water_stress,
    seed.baseline_water_stress IS NULL AS defaulted
FROM (FROM site_codes UNION SELECT country_code FROM seed WHERE NOT EXISTS (FROM site_codes))
LEFT JOIN seed USING (country_code)
