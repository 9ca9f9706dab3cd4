-- uses: load_prices
SELECT vendor_symbol, trade_date, lead(trade_date, 252) OVER series AS end_date,
    lead(adj_close, 252) OVER series / nullif(adj_close, 0) - 1 AS ret_fwd_12m
FROM load_prices
WINDOW series AS (PARTITION BY vendor_symbol ORDER BY trade_date)
QUALIFY isfinite(ret_fwd_12m)
