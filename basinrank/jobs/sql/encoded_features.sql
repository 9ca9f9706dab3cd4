-- uses: training_table
WITH numbers AS (
    SELECT symbol, input, if(count(x) FILTER (y_target IS NOT NULL) OVER i = 0, NULL,
        coalesce(x, median(x) FILTER (y_target IS NOT NULL) OVER i)) AS filled
    FROM training_table UNPIVOT INCLUDE NULLS (
        x FOR input IN (COLUMNS(* EXCLUDE (symbol, name, sector, y_target, target_kind)))
    )
    WINDOW i AS (PARTITION BY input)
), known AS (
    SELECT sector, count(*) AS size
    FROM training_table
    WHERE y_target IS NOT NULL AND sector IS NOT NULL
    GROUP BY sector
), sectors AS (
    SELECT symbol, coalesce(sector, (SELECT first(sector ORDER BY size DESC, sector) FROM known)) AS sector,
        coalesce((SELECT list(sector ORDER BY sector) FROM known), []) AS levels
    FROM training_table
)
SELECT * EXCLUDE (levels), [(level = sector)::DOUBLE FOR level IN levels] AS sector_onehot
FROM numbers PIVOT (
    first(filled) FOR input IN (
        'water_intensity_m3', 'baseline_water_stress', 'has_water_targets', 'env_score', 'social_score', 'gov_score',
        'w_stress_weighted', 'pct_ops_high_stress', 'water_vulnerability'
    )
)
JOIN sectors USING (symbol)
