-- uses: site_stress
SELECT country_code, region,
    CASE
        WHEN country_code IS NULL THEN 'no_country'
        WHEN match_level <> 'none' THEN 'no_value'
        WHEN country_code NOT IN (SELECT country_code FROM load_stress_lookup) THEN 'unknown_country'
        ELSE 'unknown_region'
    END AS reason,
    count(*) AS n_sites, count(DISTINCT symbol) AS n_symbols
FROM site_stress
WHERE defaulted
GROUP BY country_code, region, match_level
