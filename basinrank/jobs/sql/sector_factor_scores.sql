-- uses: clean_fundamentals, current_profiles
SELECT *,
    if(max(bm) OVER () - min(bm) OVER () > 1e-12, (bm - avg(bm) OVER ()) / stddev(bm) OVER (), 0) AS bm_z,
    if(max(prof) OVER () - min(prof) OVER () > 1e-12, (prof - avg(prof) OVER ()) / stddev(prof) OVER (), 0) AS prof_z,
    if(max(bm) OVER s - min(bm) OVER s > 1e-12, (bm - avg(bm) OVER s) / stddev(bm) OVER s, 0) AS bm_z_sec,
    if(max(prof) OVER s - min(prof) OVER s > 1e-12, (prof - avg(prof) OVER s) / stddev(prof) OVER s, 0) AS prof_z_sec
FROM (
    SELECT symbol, coalesce(sector, 'UNK') AS sector, bm, prof
    FROM clean_fundamentals LEFT JOIN current_profiles USING (symbol)
)
WINDOW s AS (PARTITION BY sector)
