-- Every listed symbol with its first listing.
SELECT * FROM listings
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq) = 1
