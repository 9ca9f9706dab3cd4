-- uses: companies, extract_profiles
WITH asked AS (
    SELECT symbol, row_number() OVER (ORDER BY companies.seq) AS position
    FROM companies ANTI JOIN company_profiles USING (symbol)
    QUALIFY position <= 60
), answers AS (
    SELECT * FROM extract_profiles WHERE feed = 'overview' QUALIFY seq = min(seq) OVER (PARTITION BY symbol)
)
SELECT symbol, position, sector, country, seq IS NOT NULL AS profile_added,
    country IS NOT NULL AND NOT EXISTS (FROM sites WHERE sites.symbol = asked.symbol) AS site_added
FROM asked LEFT JOIN answers USING (symbol)
