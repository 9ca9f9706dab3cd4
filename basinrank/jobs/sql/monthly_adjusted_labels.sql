-- uses: factor_residuals
SELECT month_start, symbol, sector, trade_date, ret_fwd_12m, target FROM factor_residuals WHERE month_start IS NOT NULL
