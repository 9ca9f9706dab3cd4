-- uses: extract_profiles
SELECT feed, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS n_records,
    count(*) FILTER (answer IS NULL) AS n_failed,
    count(*) FILTER (seq IN (SELECT seq FROM extract_profiles)) AS n_with_profile
FROM vendor_answers
GROUP BY feed, fetch_date
