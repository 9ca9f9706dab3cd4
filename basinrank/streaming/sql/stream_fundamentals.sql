-- uses: fundamentals_upsert
SELECT * EXCLUDE (action) FROM fundamentals_upsert
