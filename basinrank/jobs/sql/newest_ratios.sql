-- Every symbol's last valid vendor record.
-- uses: extract_fundamentals
SELECT symbol, pb, roe, profit_margin, seq FROM extract_fundamentals
QUALIFY seq = max(seq) OVER (PARTITION BY symbol)
