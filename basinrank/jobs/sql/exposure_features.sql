-- uses: companies, current_profiles, owner_exposure
SELECT symbol, sector, coalesce(number, 0.3) AS water_vulnerability,
    coalesce(w_stress_weighted, 2.5) AS w_stress_weighted, coalesce(pct_ops_high_stress, 0) AS pct_ops_high_stress
FROM companies
LEFT JOIN current_profiles USING (symbol)
LEFT JOIN owner_exposure USING (symbol)
LEFT JOIN sector_vulnerability USING (sector)
LEFT JOIN decimal_texts ON text = sector_vulnerability.water_vulnerability
