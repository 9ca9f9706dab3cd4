-- uses: companies, current_profiles, resolve_symbols
SELECT coalesce(sector, 'UNK') AS sector,
    count(*) AS n_symbols,
    count(*) FILTER (symbol IN (SELECT symbol FROM company_profiles)) AS n_profiled,
    count(*) FILTER (symbol IN (SELECT symbol FROM sites)) AS n_with_sites,
    count(*) FILTER (symbol IN (SELECT symbol FROM fundamentals)) AS n_with_fundamentals,
    count(*) FILTER (symbol IN (SELECT symbol FROM return_labels WHERE isfinite(target))) AS n_labelled,
    count(*) FILTER (symbol IN (SELECT symbol FROM investable_universe)) AS n_investable,
    count(*) FILTER (symbol IN (SELECT symbol FROM resolve_symbols WHERE vendor_symbol IS NOT NULL)) AS n_mapped
FROM companies LEFT JOIN current_profiles USING (symbol)
GROUP BY 1
