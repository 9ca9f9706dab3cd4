-- uses: issuer_groups, composite_score
SELECT group_symbol, symbol, group_size, overall_score, dense_rank() OVER (ORDER BY rank) AS rank
FROM (
    SELECT * FROM issuer_groups JOIN composite_score USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY group_symbol ORDER BY rank, symbol) = 1
)
