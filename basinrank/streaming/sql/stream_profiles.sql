-- uses: current_profiles, extract_profiles
SELECT symbol, sector, country, NULL::VARCHAR AS feed, NULL::BIGINT AS record_seq FROM current_profiles
UNION ALL
SELECT symbol, sector, country, feed, seq
FROM extract_profiles ANTI JOIN current_profiles USING (symbol)
QUALIFY seq = min(seq) OVER (PARTITION BY symbol)
