WITH per_security AS (
    SELECT symbol, exchange, name, asset_type, isin, seq
    FROM listings
    WHERE symbol IS NOT NULL
        AND status = 'Active'
        AND asset_type IN ('Stock', 'Common Stock', 'Equity')
        AND exchange IN ('NYSE', 'NASDAQ', 'NYSE AMERICAN', 'XPAR', 'XAMS', 'XBRU', 'XDUB', 'XLIS', 'XMIL', 'XOSL')
        AND NOT list_has_any(
            [lower(word) FOR word IN regexp_extract_all(coalesce(name, ''), '[A-Za-z]+')],
            ['etf', 'etn', 'fund', 'preferred', 'preference', 'warrant', 'certificate', 'adr', 'note', 'unit', 'spac']
        )
    QUALIFY isin IS NULL
        OR row_number() OVER (PARTITION BY isin ORDER BY asset_type = 'Equity', name NULLS LAST, seq) = 1
)
SELECT * FROM per_security
QUALIFY row_number() OVER (
    PARTITION BY symbol, exchange ORDER BY isin IS NULL, asset_type = 'Equity', name NULLS LAST, seq
) = 1
