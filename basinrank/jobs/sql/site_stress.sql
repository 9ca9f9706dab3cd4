-- uses: load_stress_lookup
WITH placed AS (
    SELECT seq, symbol, site_id, country_code, coalesce(upper(region), 'ANY') AS region, coalesce(number, 1) AS weight
    FROM sites
    LEFT JOIN country_codes USING (country)
    LEFT JOIN decimal_texts ON text = sites.weight
), matched AS (
    SELECT placed.*,
        CASE WHEN whole.n_rows > 0 THEN 'country' WHEN part.n_rows > 0 THEN 'region' ELSE 'none' END AS match_level,
        if(whole.n_rows > 0, whole.baseline_water_stress, part.baseline_water_stress) AS found
    FROM placed
    LEFT JOIN load_stress_lookup AS whole ON whole.country_code = placed.country_code AND whole.region = 'ANY'
    LEFT JOIN load_stress_lookup AS part ON part.country_code = placed.country_code AND part.region = placed.region
)
SELECT * EXCLUDE (found), coalesce(found, 2.5) AS stress, found IS NULL AS defaulted, stress >= 4 AS high_stress
FROM matched
