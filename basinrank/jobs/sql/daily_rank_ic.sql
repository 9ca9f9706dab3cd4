-- uses: company_returns, composite_score
WITH ranked AS (
    SELECT trade_date,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS x,
        (rank() OVER by_return + count(*) OVER by_return) / 2 AS y
    FROM company_returns JOIN composite_score USING (symbol)
    WINDOW by_score AS (PARTITION BY trade_date ORDER BY round(overall_score, 10)),
        by_return AS (PARTITION BY trade_date ORDER BY round(ret_fwd_12m, 10))
)
SELECT trade_date, count(*) AS n, if(isfinite(corr(x, y)), corr(x, y), NULL) AS ic FROM ranked GROUP BY trade_date
