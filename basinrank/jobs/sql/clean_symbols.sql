SELECT DISTINCT symbol,
    symbol SIMILAR TO '[A-Za-z0-9.-]{1,12}'
    AND NOT (
        symbol LIKE '-%' OR symbol ILIKE '%-P-%' OR symbol ILIKE '%.WT%' OR symbol ILIKE '%.PR%'
        OR symbol ILIKE '%-U' OR symbol ILIKE '%-W' OR symbol ILIKE '%-WS' OR symbol ILIKE '%-WT'
    ) AS usable
FROM listings
WHERE symbol IS NOT NULL
