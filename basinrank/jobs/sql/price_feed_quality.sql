WITH fetches AS (
    SELECT vendor_symbol, trade_date, count(*) AS n_rows,
        last(if(isfinite(adj_close), adj_close, NULL) ORDER BY fetched_at) AS adj_close,
        count(DISTINCT [if(isfinite(adj_close), adj_close + 0, NULL)]) > 1 AS restated
    FROM daily_prices
    GROUP BY vendor_symbol, trade_date
), days AS (
    SELECT *, trade_date - lag(trade_date) OVER (PARTITION BY vendor_symbol ORDER BY trade_date) AS gap
    FROM fetches
)
SELECT vendor_symbol, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_days, min(trade_date) AS first_date,
    max(trade_date) AS last_date, max(gap) AS longest_gap_days,
    count(*) FILTER (adj_close > 0 IS NOT TRUE) AS n_unusable_days, count(*) FILTER (restated) AS n_restated_days
FROM days
GROUP BY vendor_symbol
