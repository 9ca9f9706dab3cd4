WITH frequencies AS (
    SELECT column_name, value, count(*) AS frequency
    FROM sites UNPIVOT INCLUDE NULLS (value FOR column_name IN (symbol, site_id, country, region, weight))
    GROUP BY ALL
    UNION ALL SELECT unnest(['symbol', 'site_id', 'country', 'region', 'weight']), NULL, 0
)
SELECT column_name,
    sum(if(value IS NULL, 0, frequency))::BIGINT AS n,
    sum(if(value IS NULL, frequency, 0))::BIGINT AS n_null,
    count(value) AS n_unique,
    first(value ORDER BY frequency DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(frequency) FILTER (value IS NOT NULL) AS top_count
FROM frequencies
GROUP BY column_name
