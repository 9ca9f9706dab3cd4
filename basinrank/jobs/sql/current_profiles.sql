-- Every symbol's first profile, with indicators that are finite or null.
SELECT symbol, sector, country,
    if(isfinite(water_intensity_m3), water_intensity_m3, NULL) AS water_intensity_m3,
    if(isfinite(baseline_water_stress), baseline_water_stress, NULL) AS baseline_water_stress,
    if(isfinite(has_water_targets), has_water_targets, NULL) AS has_water_targets,
    if(isfinite(env_score), env_score, NULL) AS env_score,
    if(isfinite(social_score), social_score, NULL) AS social_score,
    if(isfinite(gov_score), gov_score, NULL) AS gov_score
FROM company_profiles
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq) = 1
