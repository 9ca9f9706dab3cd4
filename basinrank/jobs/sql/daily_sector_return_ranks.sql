-- uses: company_returns, current_profiles
SELECT *,
    if(
        max(ret_fwd_12m) OVER peers - min(ret_fwd_12m) OVER peers > 1e-12,
        (ret_fwd_12m - avg(ret_fwd_12m) OVER peers) / stddev(ret_fwd_12m) OVER peers,
        0
    ) AS ret_z_sec,
    dense_rank() OVER (peers ORDER BY round(ret_fwd_12m, 10)) / count(DISTINCT round(ret_fwd_12m, 10)) OVER peers
        AS ret_rank
FROM (
    SELECT symbol, trade_date, coalesce(sector, 'UNK') AS sector, ret_fwd_12m
    FROM company_returns LEFT JOIN current_profiles USING (symbol)
)
WINDOW peers AS (PARTITION BY trade_date, sector)
