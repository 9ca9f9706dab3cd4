-- uses: investable_universe
SELECT symbol, exchange, cik,
    coalesce(isin, cik::VARCHAR, symbol) AS canonical_id,
    CASE WHEN isin IS NOT NULL THEN 'isin' WHEN cik IS NOT NULL THEN 'cik' ELSE 'ticker' END AS id_kind,
    country AS listing_country
FROM investable_universe
LEFT JOIN (SELECT ticker, min(cik) AS cik FROM issuer_registry GROUP BY ticker) ON ticker = symbol
LEFT JOIN exchange_country USING (exchange)
