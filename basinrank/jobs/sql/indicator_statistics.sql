WITH cells AS (
    SELECT column_name, raw FROM company_profiles UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (
            water_intensity_m3, baseline_water_stress, has_water_targets, env_score, social_score, gov_score
        )
    )
    UNION ALL
    SELECT column_name, raw FROM fundamentals UNPIVOT INCLUDE NULLS (raw FOR column_name IN (pb, roe, profit_margin))
), names AS (
    SELECT unnest([
        'water_intensity_m3', 'baseline_water_stress', 'has_water_targets', 'env_score', 'social_score', 'gov_score',
        'pb', 'roe', 'profit_margin'
    ]) AS column_name
)
SELECT column_name, count(value) AS n, count(present) - count(value) AS n_missing, avg(value) AS mean,
    stddev(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM names
LEFT JOIN (SELECT column_name, true AS present, if(isfinite(raw), raw, NULL) AS value FROM cells) USING (column_name)
GROUP BY column_name
