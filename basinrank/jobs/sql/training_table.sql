-- uses: proxy_target
WITH joined AS (
    SELECT *, list_avg([env_score, social_score, gov_score]) AS pillar_mean
    FROM (SELECT symbol, name FROM companies)
    JOIN (SELECT * EXCLUDE (sector) FROM exposure_features) USING (symbol)
    JOIN proxy_target USING (symbol)
    LEFT JOIN current_profiles USING (symbol)
)
SELECT symbol, name, sector, water_intensity_m3, baseline_water_stress, has_water_targets, env_score, social_score,
    gov_score, w_stress_weighted, pct_ops_high_stress, water_vulnerability,
    if(count(pillar_mean) OVER () >= 50, pillar_mean, proxy) AS y_target,
    if(count(pillar_mean) OVER () >= 50, 'pillar_mean', 'water_proxy') AS target_kind
FROM joined
