-- uses: exposure_features
WITH measured AS (
    SELECT 'universe' AS scope, w_stress_weighted, pct_ops_high_stress FROM exposure_features
    UNION ALL SELECT 'with_sites', w_stress_weighted, pct_ops_high_stress FROM owner_exposure
    UNION ALL VALUES ('universe', NULL, NULL), ('with_sites', NULL, NULL)
)
SELECT scope, feature, count(value) AS n, avg(value) AS mean, stddev(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM measured UNPIVOT INCLUDE NULLS (value FOR feature IN (w_stress_weighted, pct_ops_high_stress))
GROUP BY scope, feature
