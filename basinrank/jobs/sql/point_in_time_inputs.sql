-- uses: investable_universe, load_stress_lookup
WITH grid AS (
    SELECT unnest(generate_series(DATE '2020-06-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS month_start, symbol
    FROM (SELECT DISTINCT symbol FROM investable_universe)
), sectors AS (
    SELECT month_start, symbol, sector FROM grid JOIN sector_history USING (symbol)
    WHERE known_on < month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, symbol ORDER BY known_on DESC, seq DESC) = 1
), ratios AS (
    SELECT month_start, symbol, pb, roe, profit_margin FROM grid JOIN fundamentals_history USING (symbol)
    WHERE known_on < month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, symbol ORDER BY period_end DESC, known_on DESC, seq DESC) = 1
), spelled AS (
    SELECT *, upper(regexp_replace(country, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS spelling, try_cast(
        regexp_extract(weight, '^[\s\pZ\v\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ\v\x85]*$', 1) AS DOUBLE
    ) AS size
    FROM site_history
), open_sites AS (
    SELECT month_start, symbol, coalesce(country_code, left(spelling, 2)) AS code,
        coalesce(upper(region), 'ANY') AS place, if(isfinite(size), size, 1) AS size
    FROM grid JOIN spelled USING (symbol)
    LEFT JOIN (FROM country_aliases WHERE spelling NOT SIMILAR TO '\pL\pL') USING (spelling)
    WHERE known_on < month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, symbol, site_id ORDER BY known_on DESC, seq DESC) = 1
        AND NOT closed
), stressed AS (
    SELECT month_start, symbol, size,
        coalesce(if(whole.n_rows > 0, whole.baseline_water_stress, part.baseline_water_stress), 2.5) AS stress
    FROM open_sites
    LEFT JOIN load_stress_lookup AS whole ON whole.country_code = code AND whole.region = 'ANY'
    LEFT JOIN load_stress_lookup AS part ON part.country_code = code AND part.region = place
), owners AS (
    SELECT month_start, symbol, count(*) AS n_sites,
        sum(stress * size) / if(sum(size) = 0, 1e-9, sum(size)) AS mean_stress,
        sum(if(stress >= 4, size, 0)) / if(sum(size) = 0, 1e-9, sum(size)) AS high_share
    FROM stressed
    GROUP BY ALL
)
SELECT month_start, symbol, sector, if(isfinite(pb), pb, NULL) AS pb, if(isfinite(roe), roe, NULL) AS roe,
    if(isfinite(profit_margin), profit_margin, NULL) AS profit_margin, coalesce(n_sites, 0) AS n_sites,
    coalesce(number, 0.3) AS water_vulnerability, coalesce(mean_stress, 2.5) AS w_stress_weighted,
    coalesce(high_share, 0) AS pct_ops_high_stress
FROM grid
LEFT JOIN sectors USING (month_start, symbol)
LEFT JOIN ratios USING (month_start, symbol)
LEFT JOIN owners USING (month_start, symbol)
LEFT JOIN sector_vulnerability USING (sector)
LEFT JOIN decimal_texts ON text = sector_vulnerability.water_vulnerability
