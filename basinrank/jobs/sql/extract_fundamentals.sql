-- uses: vendor_answers
WITH found AS (
    SELECT seq, symbol, [
        try_cast(
            regexp_extract(text, '^[\s\pZ\v\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ\v\x85]*$', 1) AS DOUBLE
        )
        FOR text IN json_extract_string(answer, ['$.priceToBook', '$.returnOnEquity', '$.profitMargins'])
    ] AS ratios
    FROM vendor_answers
    WHERE feed = 'info' AND answer IS NOT NULL
)
SELECT seq, symbol,
    if(isfinite(ratios[1]), ratios[1], NULL) AS pb,
    if(isfinite(ratios[2]), ratios[2], NULL) AS roe,
    if(isfinite(ratios[3]), ratios[3], NULL) AS profit_margin
FROM found
