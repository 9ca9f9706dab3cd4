-- Every country text of any table with its code.
WITH texts AS (
    SELECT country, upper(regexp_replace(country, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS spelling
    FROM (SELECT country FROM sites UNION SELECT country FROM company_profiles UNION SELECT country FROM stress_lookup)
    WHERE country IS NOT NULL
), ruled AS (
    SELECT *, CASE
        WHEN spelling = '' THEN 'blank'
        WHEN spelling SIMILAR TO '\pL\pL' THEN 'code'
        WHEN country_code IS NOT NULL THEN 'alias'
        ELSE 'cut'
    END AS rule_used
    FROM texts LEFT JOIN country_aliases USING (spelling)
)
SELECT country, if(rule_used = 'alias', country_code, nullif(left(spelling, 2), '')) AS country_code, rule_used
FROM ruled
