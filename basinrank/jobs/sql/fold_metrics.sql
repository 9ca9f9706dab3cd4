-- A null scope stands for the whole fold.
-- uses: sector_folds, model_features
WITH predicted AS (
    SELECT fold, unnest([NULL, sector]) AS scope, target_rank AS outcome, round(1 - stress_x_vuln / 5, 10) AS guess
    FROM sector_folds JOIN model_features USING (symbol, sector)
), ranked AS (
    SELECT *,
        (rank() OVER by_guess + count(*) OVER by_guess) / 2 AS x,
        (rank() OVER by_outcome + count(*) OVER by_outcome) / 2 AS y
    FROM predicted
    WINDOW by_guess AS (PARTITION BY fold, scope ORDER BY guess),
        by_outcome AS (PARTITION BY fold, scope ORDER BY outcome)
), measured AS (
    SELECT fold, scope, count(*) AS size,
        if(min(outcome) < max(outcome), 1 - avg((outcome - guess) ** 2) / var_pop(outcome), NULL) AS explained,
        if(isfinite(corr(x, y)), corr(x, y), NULL) AS rho
    FROM ranked
    GROUP BY fold, scope
)
SELECT fold, max(size) AS n, max(explained) FILTER (scope IS NULL) AS r2, max(rho) FILTER (scope IS NULL) AS ic,
    avg(rho) FILTER (scope IS NOT NULL) AS ic_sector, count(rho) FILTER (scope IS NOT NULL) AS n_sectors
FROM measured
GROUP BY fold
