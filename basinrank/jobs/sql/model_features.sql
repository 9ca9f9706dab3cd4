-- uses: exposure_features, clean_fundamentals
WITH labelled AS (
    SELECT symbol, coalesce(sector, 'UNK') AS sector, w_stress_weighted, pct_ops_high_stress, water_vulnerability,
        bm, roe, profit_margin, target
    FROM exposure_features
    JOIN return_labels USING (symbol)
    LEFT JOIN clean_fundamentals USING (symbol)
    WHERE isfinite(target)
), scored AS (
    SELECT symbol, input, if(max(x) OVER s - min(x) OVER s > 1e-12, (x - avg(x) OVER s) / stddev(x) OVER s, 0) AS z
    FROM labelled UNPIVOT INCLUDE NULLS (
        x FOR input IN (w_stress_weighted, pct_ops_high_stress, water_vulnerability, bm, roe, profit_margin)
    )
    WINDOW s AS (PARTITION BY sector, input)
)
SELECT symbol, sector,
    z['w_stress_weighted'] AS w_stress_weighted_z_sec,
    z['pct_ops_high_stress'] AS pct_ops_high_stress_z_sec,
    z['water_vulnerability'] AS water_vulnerability_z_sec,
    z['bm'] AS bm_z_sec,
    z['roe'] AS roe_z_sec,
    z['profit_margin'] AS profit_margin_z_sec,
    w_stress_weighted * water_vulnerability AS stress_x_vuln,
    w_stress_weighted * w_stress_weighted AS stress_sq,
    (pct_ops_high_stress > 0)::DOUBLE AS hs_flag,
    dense_rank() OVER (s ORDER BY target) / count(DISTINCT target) OVER s AS target_rank
FROM labelled JOIN (SELECT symbol, map(list(input), list(z)) AS z FROM scored GROUP BY symbol) USING (symbol)
WINDOW s AS (PARTITION BY sector)
