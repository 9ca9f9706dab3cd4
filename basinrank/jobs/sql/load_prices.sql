SELECT vendor_symbol, trade_date, if(isfinite(adj_close), adj_close, NULL) AS adj_close, fetched_at
FROM daily_prices
WHERE trade_date BETWEEN DATE '2020-06-30' AND DATE '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY vendor_symbol, trade_date ORDER BY fetched_at DESC) = 1
