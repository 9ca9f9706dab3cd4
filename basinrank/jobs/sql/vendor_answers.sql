-- Every vendor record once, with its payload as "answer" if that is a valid JSON object.
SELECT DISTINCT seq, symbol, feed, fetched_at,
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS answer
FROM vendor_records
