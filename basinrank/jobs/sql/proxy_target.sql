-- uses: exposure_features
WITH filled AS (
    SELECT symbol, w_stress_weighted, pct_ops_high_stress,
        coalesce(water_intensity_m3, median(water_intensity_m3) OVER (), 0) AS intensity
    FROM exposure_features LEFT JOIN current_profiles USING (symbol)
), bounded AS (
    SELECT *, min(intensity) OVER () AS low, max(intensity) OVER () AS high FROM filled
)
SELECT symbol, intensity, if(high - low > 1e-12, 1 - (intensity - low) / (high - low), 0.5) AS inverse_intensity,
    0.5 * (1 - least(greatest(w_stress_weighted / 5, 0), 1))
    + 0.3 * (1 - least(greatest(pct_ops_high_stress, 0), 1))
    + 0.2 * inverse_intensity AS proxy
FROM bounded
