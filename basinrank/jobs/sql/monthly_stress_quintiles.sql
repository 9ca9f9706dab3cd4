-- uses: month_end_returns, owner_exposure
SELECT month_start, quintile, count(*) AS n_symbols, avg(w_stress_weighted) AS mean_stress,
    avg(ret_fwd_12m) AS mean, stddev(ret_fwd_12m) AS std
FROM (
    SELECT *, ntile(5) OVER (PARTITION BY month_start ORDER BY round(w_stress_weighted, 10), symbol) AS quintile
    FROM month_end_returns JOIN owner_exposure USING (symbol)
)
GROUP BY month_start, quintile
