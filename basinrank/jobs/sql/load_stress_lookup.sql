-- uses: country_codes, decimal_texts
SELECT country_code, region, number AS baseline_water_stress, count(*) OVER place AS n_rows
FROM (SELECT * REPLACE (coalesce(upper(region), 'ANY') AS region) FROM stress_lookup) AS entries
JOIN country_codes USING (country)
LEFT JOIN decimal_texts ON text = entries.baseline_water_stress
WHERE country_code IS NOT NULL
WINDOW place AS (PARTITION BY country_code, region)
QUALIFY seq = max(seq) OVER place
