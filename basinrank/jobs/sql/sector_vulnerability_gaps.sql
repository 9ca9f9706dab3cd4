-- uses: companies, current_profiles, decimal_texts
WITH entries AS (
    SELECT sector, number IS NOT NULL AS has_value,
        upper(regexp_replace(sector, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS loose
    FROM sector_vulnerability LEFT JOIN decimal_texts ON text = water_vulnerability
), sectors AS (
    SELECT sector, count(*) AS n_symbols,
        upper(regexp_replace(sector, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS loose
    FROM companies LEFT JOIN current_profiles USING (symbol)
    GROUP BY sector
), gaps AS (
    SELECT sector, has_value, n_symbols,
        (SELECT min(near.sector) FROM entries AS near WHERE near.has_value AND near.loose = sectors.loose)
            AS similar_entry
    FROM sectors LEFT JOIN entries USING (sector)
    WHERE has_value IS NOT TRUE
)
SELECT sector,
    CASE
        WHEN sector IS NULL THEN 'no_sector'
        WHEN has_value IS NOT NULL THEN 'no_value'
        WHEN similar_entry IS NOT NULL THEN 'other_spelling'
        ELSE 'unknown_sector'
    END AS reason,
    similar_entry, n_symbols
FROM gaps
