-- The exposure of every owner of a site, listed or not.
-- uses: site_stress
SELECT symbol, count(*) AS n_sites, sum(weight) AS total_weight,
    sum(stress * weight) / if(sum(weight) = 0, 1e-9, sum(weight)) AS w_stress_weighted,
    sum(if(high_stress, weight, 0)) / if(sum(weight) = 0, 1e-9, sum(weight)) AS pct_ops_high_stress
FROM site_stress
WHERE symbol IS NOT NULL
GROUP BY symbol
