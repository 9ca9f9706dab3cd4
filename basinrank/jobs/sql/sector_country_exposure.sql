-- uses: site_stress, current_profiles
WITH shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY symbol) AS share
    FROM site_stress SEMI JOIN listings USING (symbol)
    WHERE weight > 0
)
SELECT coalesce(sector, 'UNK') AS sector, country_code, count(*) AS n_sites, count(DISTINCT symbol) AS n_symbols,
    sum(share) AS footprint, sum(if(high_stress, share, 0)) AS high_stress_footprint,
    sum(share * stress) / sum(share) AS mean_stress
FROM shares LEFT JOIN current_profiles USING (symbol)
GROUP BY ALL
