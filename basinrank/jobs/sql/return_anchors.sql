-- uses: company_returns
SELECT symbol, vendor_symbol, trade_date, ret_fwd_12m
FROM company_returns
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
