-- uses: companies
WITH RECURSIVE holdings AS (
    SELECT symbol, 'isin:' || isin AS identifier FROM listings WHERE symbol IS NOT NULL AND isin IS NOT NULL
    UNION SELECT ticker, 'cik:' || cik FROM issuer_registry WHERE ticker IN (SELECT symbol FROM companies)
), spokes AS (
    SELECT symbol, min(symbol) OVER (PARTITION BY identifier) AS hub FROM holdings
), links AS (
    SELECT symbol, hub AS neighbour FROM spokes UNION SELECT hub, symbol FROM spokes
), reached (origin, symbol) AS (
    SELECT symbol, symbol FROM companies ANTI JOIN (FROM links WHERE neighbour < symbol) USING (symbol)
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (symbol) WHERE origin < neighbour
)
SELECT symbol, min(origin) AS group_symbol, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY symbol
