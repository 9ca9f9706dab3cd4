-- uses: investable_universe, extract_fundamentals
SELECT symbol, pb, roe, profit_margin, seq
FROM extract_fundamentals
WHERE symbol IN (SELECT symbol FROM investable_universe)
QUALIFY seq = min(seq) OVER (PARTITION BY symbol)
