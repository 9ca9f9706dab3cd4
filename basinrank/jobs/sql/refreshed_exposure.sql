-- uses: exposure_features, populate_profiles
WITH new_sites AS (
    SELECT symbol, weight, stress, 'stored' AS site_source
    FROM site_stress
    QUALIFY seq = min(seq) OVER (PARTITION BY symbol, site_id)
    UNION ALL
    SELECT symbol, 1, coalesce(lookup.baseline_water_stress, 2.5), 'default'
    FROM (
        SELECT *, upper(regexp_replace(country, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS spelling
        FROM populate_profiles ANTI JOIN sites USING (symbol)
    )
    LEFT JOIN (FROM country_aliases WHERE spelling NOT SIMILAR TO '\pL\pL') AS aliases USING (spelling)
    LEFT JOIN load_stress_lookup AS lookup
        ON lookup.country_code = coalesce(aliases.country_code, left(spelling, 2)) AND lookup.region = 'ANY'
    WHERE country <> ''
), owners AS (
    SELECT symbol, site_source,
        sum(stress * weight) / if(sum(weight) = 0, 1e-9, sum(weight)) AS mean_stress,
        sum(if(stress >= 4, weight, 0)) / if(sum(weight) = 0, 1e-9, sum(weight)) AS high_share
    FROM new_sites
    GROUP BY ALL
)
SELECT symbol, sector, coalesce(number, 0.3) AS water_vulnerability, coalesce(mean_stress, 2.5) AS w_stress_weighted,
    coalesce(high_share, 0) AS pct_ops_high_stress, stress_before, coalesce(site_source, 'none') AS site_source
FROM (SELECT symbol, w_stress_weighted AS stress_before FROM exposure_features)
LEFT JOIN populate_profiles USING (symbol)
LEFT JOIN owners USING (symbol)
LEFT JOIN sector_vulnerability USING (sector)
LEFT JOIN decimal_texts ON text = sector_vulnerability.water_vulnerability
