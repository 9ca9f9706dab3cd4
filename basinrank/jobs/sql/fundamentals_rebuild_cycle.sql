-- uses: investable_universe, clean_fundamentals, vendor_answers, extract_fundamentals
WITH records AS (
    SELECT extract_fundamentals.*, epoch(fetched_at) < epoch(TIMESTAMP '2025-06-01') AS is_early
    FROM extract_fundamentals JOIN vendor_answers USING (seq, symbol)
    WHERE symbol IN (SELECT symbol FROM investable_universe)
), rebuilt AS (
    SELECT symbol, pb, roe, profit_margin FROM records WHERE is_early QUALIFY seq = min(seq) OVER (PARTITION BY symbol)
)
SELECT 1::BIGINT AS run, symbol, pb, roe, profit_margin FROM clean_fundamentals
UNION ALL
SELECT 1, symbol, pb, roe, profit_margin FROM records ANTI JOIN fundamentals USING (symbol)
WHERE is_early QUALIFY seq = max(seq) OVER (PARTITION BY symbol)
UNION ALL
SELECT unnest([2, 3]), * FROM rebuilt
UNION ALL
SELECT 3, symbol, pb, roe, profit_margin FROM records ANTI JOIN rebuilt USING (symbol)
QUALIFY seq = max(seq) OVER (PARTITION BY symbol)
