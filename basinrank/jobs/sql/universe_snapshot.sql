-- uses: companies
SELECT symbol, name, exchange, asset_type,
    if(ipo_date SIMILAR TO '\d{4}-\d\d-\d\d' AND ipo_date >= '0001', try_cast(ipo_date AS DATE), NULL) AS ipo_date,
    if(delisting_date SIMILAR TO '\d{4}-\d\d-\d\d' AND delisting_date >= '0001', try_cast(delisting_date AS DATE), NULL)
        AS delisting_date,
    status, ticker, cik, DATE '2025-06-30' AS asof_date
FROM companies
LEFT JOIN (SELECT ticker, min(cik) AS cik FROM issuer_registry GROUP BY ticker) ON ticker = symbol
