-- One row per listed company and indicator, the value being finite or null.
-- uses: companies, current_profiles
SELECT symbol, indicator, value
FROM (SELECT * FROM (SELECT symbol FROM companies) LEFT JOIN current_profiles USING (symbol))
UNPIVOT INCLUDE NULLS (
    value FOR indicator IN (
        water_intensity_m3, baseline_water_stress, has_water_targets, env_score, social_score, gov_score
    )
)
