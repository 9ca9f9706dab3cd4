-- uses: clean_symbols, investable_universe
WITH gaps AS (
    SELECT 'profiles' AS missing_from, symbol FROM clean_symbols ANTI JOIN company_profiles USING (symbol) WHERE usable
    UNION
    SELECT 'fundamentals', symbol FROM investable_universe ANTI JOIN fundamentals USING (symbol)
)
SELECT missing_from, symbol, count(DISTINCT seq) AS n_attempts, max(fetched_at) AS last_attempt
FROM gaps LEFT JOIN (FROM vendor_records WHERE feed = 'info') USING (symbol)
GROUP BY missing_from, symbol
