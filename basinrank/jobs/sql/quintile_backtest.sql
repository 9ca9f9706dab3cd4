-- uses: return_anchors, composite_score
SELECT quintile, avg(ret_fwd_12m) AS mean, stddev(ret_fwd_12m) AS std, count(*) AS n_symbols
FROM (
    SELECT ret_fwd_12m, ntile(5) OVER (ORDER BY round(overall_score, 10), symbol) AS quintile
    FROM return_anchors JOIN composite_score USING (symbol)
)
GROUP BY quintile
