-- Every investable company's last forward return of each month.
-- uses: company_returns
SELECT date_trunc('month', trade_date)::DATE AS month_start, symbol, trade_date, ret_fwd_12m
FROM company_returns
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol, month_start)
