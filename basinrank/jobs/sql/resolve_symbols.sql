-- uses: investable_universe
WITH symbols AS (
    SELECT DISTINCT symbol, [symbol] || [
        split_part(symbol, '.', 1) || suffix
        FOR suffix IN [
            '.TO', '.V', '.L', '.PA', '.AS', '.BR', '.MC', '.MI', '.DE', '.SW', '.VI', '.CO',
            '.OL', '.ST', '.HE', '.DK', '.SI', '.HK', '.NS', '.BO', '.AX', '.NZ', '.SA', '.MX'
        ]
        IF NOT ends_with(symbol, suffix)
    ] AS candidates
    FROM investable_universe
), tried AS (
    SELECT symbol, unnest(candidates) AS candidate, generate_subscripts(candidates, 1) AS attempt FROM symbols
), priced AS (
    SELECT DISTINCT vendor_symbol FROM daily_prices WHERE trade_date BETWEEN DATE '2022-06-30' AND DATE '2025-06-30'
)
SELECT symbol, arg_min(vendor_symbol, attempt) FILTER (vendor_symbol IS NOT NULL) AS vendor_symbol
FROM tried LEFT JOIN priced ON vendor_symbol = candidate
GROUP BY symbol
