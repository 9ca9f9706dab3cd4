-- uses: fold_metrics
SELECT count(*) AS n_splits, avg(r2) AS r2_cv_mean, stddev_pop(r2) AS r2_cv_std, avg(ic) AS ic_cv_mean,
    stddev_pop(ic) AS ic_cv_std, avg(ic_sector) AS ic_sec_mean, stddev_pop(ic_sector) AS ic_sec_std
FROM fold_metrics
