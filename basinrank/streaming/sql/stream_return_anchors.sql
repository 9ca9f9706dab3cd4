-- uses: forward_returns
SELECT * FROM forward_returns QUALIFY trade_date = max(trade_date) OVER (PARTITION BY vendor_symbol)
