-- The stored ratios, finite or null, with the value and profitability factors.
SELECT *, -ln(if(pb > 0, pb, NULL)) AS bm, coalesce(roe, profit_margin) AS prof
FROM (
    SELECT symbol,
        if(isfinite(pb), pb, NULL) AS pb,
        if(isfinite(roe), roe, NULL) AS roe,
        if(isfinite(profit_margin), profit_margin, NULL) AS profit_margin
    FROM fundamentals
)
