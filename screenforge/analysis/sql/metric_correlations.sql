-- uses: response_rows
WITH tall AS (
    SELECT dataset, row_index, metric, if(isfinite(mean), mean, NULL) AS mean
    FROM response_rows UNPIVOT INCLUDE NULLS
         (mean FOR metric IN (fit_auc, fit_ic50, fit_r2, fit_ec50se, fit_einf, fit_hs, aac, auc, dss))
), paired AS (
    SELECT dataset, a.metric AS metric_a, b.metric AS metric_b,
           if(b.mean IS NULL, NULL, a.mean) AS x, if(a.mean IS NULL, NULL, b.mean) AS y
    FROM tall a JOIN tall b USING (dataset, row_index)
    WHERE a.metric < b.metric
)
SELECT dataset, metric_a, metric_b, count(x) AS n_rows,
       if(count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson
FROM paired
GROUP BY ALL
