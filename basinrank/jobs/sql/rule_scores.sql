-- The ranked rule score twice: from plain indicators and from winsorized ones.
-- uses: company_indicators
WITH variants AS (
    SELECT false AS winsorized, * FROM company_indicators
    UNION ALL
    SELECT true, symbol, indicator, if(
        indicator = 'has_water_targets' OR value IS NULL,
        value,
        least(greatest(value, quantile_cont(value, 0.05) OVER peers), quantile_cont(value, 0.95) OVER peers)
    )
    FROM company_indicators
    WINDOW peers AS (PARTITION BY indicator)
), bounded AS (
    SELECT *, min(value) OVER peers AS low, max(value) OVER peers AS high
    FROM variants
    WINDOW peers AS (PARTITION BY winsorized, indicator)
), scaled AS (
    SELECT winsorized, symbol, indicator, CASE
        WHEN low = high THEN 0.5
        WHEN indicator IN ('water_intensity_m3', 'baseline_water_stress') THEN (high - value) / (high - low)
        ELSE (value - low) / (high - low)
    END AS value
    FROM bounded
), weighted AS (
    SELECT winsorized, symbol,
        max(value) FILTER (indicator = 'water_intensity_m3') AS water_intensity,
        max(value) FILTER (indicator = 'baseline_water_stress') AS basin_stress,
        max(value) FILTER (indicator = 'has_water_targets') AS water_targets,
        0.35 * coalesce(water_intensity, 0) + 0.25 * coalesce(basin_stress, 0) + 0.20 * coalesce(water_targets, 0)
            AS water_score,
        0.10 * coalesce(max(value) FILTER (indicator = 'env_score'), 0) AS env_score_pillar,
        0.10 * coalesce(max(value) FILTER (indicator = 'social_score'), 0) AS social_score_pillar,
        0.10 * coalesce(max(value) FILTER (indicator = 'gov_score'), 0) AS gov_score_pillar,
        0.60 * water_score + 0.15 * env_score_pillar + 0.15 * social_score_pillar + 0.10 * gov_score_pillar
            AS overall_score
    FROM scaled
    GROUP BY winsorized, symbol
)
SELECT *, dense_rank() OVER (PARTITION BY winsorized ORDER BY round(overall_score, 10) DESC) AS rank FROM weighted
