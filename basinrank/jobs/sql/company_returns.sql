-- Every forward return of every investable company.
-- uses: resolve_symbols, forward_returns
SELECT symbol, forward_returns.*
FROM resolve_symbols
JOIN forward_returns ON forward_returns.vendor_symbol = coalesce(resolve_symbols.vendor_symbol, symbol)
