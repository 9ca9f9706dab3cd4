-- uses: clean_fundamentals, newest_ratios
SELECT *, if(symbol IN (SELECT symbol FROM fundamentals), 'updated', 'inserted') AS action FROM newest_ratios
UNION ALL
SELECT symbol, pb, roe, profit_margin, NULL, 'kept' FROM clean_fundamentals ANTI JOIN newest_ratios USING (symbol)
