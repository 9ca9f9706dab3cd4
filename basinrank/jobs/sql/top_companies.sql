-- uses: composite_score
SELECT symbol, row_number() OVER (ORDER BY rank, symbol) AS position, name, exchange, overall_score, rank
FROM composite_score JOIN companies USING (symbol)
QUALIFY position <= 100
