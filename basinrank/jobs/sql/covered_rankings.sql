-- uses: composite_score
WITH evidence AS (
    SELECT symbol,
        (SELECT count(value) FROM company_indicators AS own WHERE own.symbol = scored.symbol) AS n_indicators,
        (SELECT count(*) FROM sites AS own WHERE own.symbol = scored.symbol) AS n_sites,
        overall_score, rank
    FROM composite_score AS scored
)
SELECT *, dense_rank() OVER (ORDER BY rank) AS covered_rank FROM evidence WHERE n_indicators > 0 OR n_sites > 0
