-- The hand-typed texts that are finite decimal numbers.
SELECT text, try_cast(
    regexp_extract(text, '^[\s\pZ\v\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ\v\x85]*$', 1) AS DOUBLE
) AS number
FROM (
    SELECT weight AS text FROM sites
    UNION SELECT baseline_water_stress FROM stress_lookup
    UNION SELECT water_vulnerability FROM sector_vulnerability
)
WHERE isfinite(number)
