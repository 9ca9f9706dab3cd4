-- uses: current_profiles, clean_symbols, extract_profiles
SELECT *, 'stored' AS origin FROM current_profiles
UNION ALL BY NAME
SELECT symbol, sector, country, 'added' AS origin
FROM extract_profiles
WHERE feed = 'info'
    AND symbol IN (SELECT symbol FROM clean_symbols WHERE usable)
    AND symbol NOT IN (SELECT symbol FROM current_profiles)
QUALIFY seq = min(seq) OVER (PARTITION BY symbol)
