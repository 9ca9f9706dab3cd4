-- uses: factor_residuals
SELECT symbol, sector, ret_fwd_12m, bm_z, prof_z, target FROM factor_residuals WHERE month_start IS NULL
