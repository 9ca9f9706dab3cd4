-- The label regression of every month and, under a null month, of the latest returns.
-- Sector means are removed first; then value, and then what is left of profitability, are projected out.
-- uses: return_anchors, month_end_returns, current_profiles, clean_fundamentals
WITH standardised AS (
    SELECT month_start, symbol, coalesce(sector, 'UNK') AS sector, trade_date, ret_fwd_12m,
        if(max(bm) OVER m > min(bm) OVER m, (bm - avg(bm) OVER m) / stddev(bm) OVER m, 0) AS bm_z,
        if(max(prof) OVER m > min(prof) OVER m, (prof - avg(prof) OVER m) / stddev(prof) OVER m, 0) AS prof_z
    FROM (FROM month_end_returns UNION ALL BY NAME FROM return_anchors)
    LEFT JOIN current_profiles USING (symbol)
    LEFT JOIN clean_fundamentals USING (symbol)
    WINDOW m AS (PARTITION BY month_start)
), centred AS (
    SELECT *, ret_fwd_12m - avg(ret_fwd_12m) OVER s AS y, bm_z - avg(bm_z) OVER s AS b, prof_z - avg(prof_z) OVER s AS p
    FROM standardised
    WHERE bm_z IS NOT NULL AND prof_z IS NOT NULL
    WINDOW s AS (PARTITION BY month_start, sector)
), without_value AS (
    SELECT *,
        y - if(sum(b * b) OVER m > 1e-20, b * sum(b * y) OVER m / sum(b * b) OVER m, 0) AS y_left,
        p - if(sum(b * b) OVER m > 1e-20, b * sum(b * p) OVER m / sum(b * b) OVER m, 0) AS p_left
    FROM centred
    WINDOW m AS (PARTITION BY month_start)
)
SELECT month_start, symbol, sector, trade_date, ret_fwd_12m, bm_z, prof_z, y_left - if(
    sum(p_left * p_left) OVER m > 1e-20, p_left * sum(p_left * y_left) OVER m / sum(p_left * p_left) OVER m, 0
) AS target
FROM without_value
WINDOW m AS (PARTITION BY month_start)
