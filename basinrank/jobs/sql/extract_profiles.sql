-- uses: vendor_answers
WITH found AS (
    SELECT seq, symbol, feed,
        if(feed = 'info', json_extract(answer, '$.sector'), json_extract(answer, '$.Sector')) AS sector,
        if(feed = 'info', json_extract(answer, '$.country'), json_extract(answer, '$.Country')) AS country
    FROM vendor_answers
    WHERE feed IN ('info', 'overview')
), strings AS (
    SELECT seq, symbol, feed,
        if(json_type(sector) = 'VARCHAR', json_extract_string(sector, '$'), NULL) AS sector,
        if(json_type(country) = 'VARCHAR', json_extract_string(country, '$'), NULL) AS country
    FROM found
), trimmed AS (
    SELECT seq, symbol, feed,
        nullif(regexp_replace(sector, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), '') AS sector,
        nullif(regexp_replace(upper(country), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), '') AS country
    FROM strings
)
SELECT * FROM trimmed WHERE sector IS NOT NULL OR country IS NOT NULL
