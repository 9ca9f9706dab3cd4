-- uses: investable_universe, clean_fundamentals, newest_ratios
SELECT symbol, pb, roe, profit_margin, 'stored' AS origin FROM clean_fundamentals
UNION ALL
SELECT symbol, pb, roe, profit_margin, 'added'
FROM newest_ratios
WHERE symbol IN (SELECT symbol FROM investable_universe) AND symbol NOT IN (SELECT symbol FROM fundamentals)
