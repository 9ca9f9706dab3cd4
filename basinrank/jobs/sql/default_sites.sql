-- uses: current_profiles
SELECT symbol, site_id, country, region, lat, lon, weight, 'stored' AS origin
FROM sites
QUALIFY seq = min(seq) OVER (PARTITION BY symbol, site_id)
UNION ALL
SELECT symbol, symbol || '_ANY_1', country, 'ANY', NULL, NULL, '1.0', 'added'
FROM current_profiles ANTI JOIN sites USING (symbol)
WHERE country <> ''
