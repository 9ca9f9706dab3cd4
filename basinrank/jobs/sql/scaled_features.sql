-- uses: feature_values
WITH scaled AS (
    SELECT symbol, feature,
        if(max(x) OVER f - min(x) OVER f > 1e-12, (x - avg(x) OVER f) / stddev_pop(x) OVER f, 0) AS z
    FROM (SELECT *, coalesce(value, 0) AS x FROM feature_values)
    WINDOW f AS (PARTITION BY feature)
)
SELECT * FROM scaled PIVOT (
    first(z) FOR feature IN (
        'w_stress_weighted_z_sec', 'pct_ops_high_stress_z_sec', 'water_vulnerability_z_sec', 'bm_z_sec', 'roe_z_sec',
        'profit_margin_z_sec', 'stress_x_vuln', 'stress_sq', 'hs_flag'
    )
)
