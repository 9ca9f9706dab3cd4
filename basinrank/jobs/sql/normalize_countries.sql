-- uses: country_codes
SELECT country, country_code, rule_used, count(*) AS n_rows
FROM (SELECT country FROM sites UNION ALL SELECT country FROM company_profiles)
JOIN country_codes USING (country)
GROUP BY ALL
