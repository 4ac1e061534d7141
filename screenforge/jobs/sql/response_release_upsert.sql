-- uses: response_table, load_experiment_files
WITH revisions AS (
    SELECT l.dataset, 'SAMPLE_ID_' || sample_id AS sample_label, drug_id AS chem_id, time_h, study, metric, reading
    FROM load_experiment_files l JOIN download_files USING (file_id)
    WHERE reading IS NOT NULL
      AND metric IN ('fit_auc', 'fit_ic50', 'fit_r2', 'fit_ec50se', 'fit_einf', 'fit_hs', 'aac', 'auc', 'dss')
    QUALIFY rank() OVER (PARTITION BY l.dataset, sample_id, drug_id, time_h, study, metric
                         ORDER BY received_at DESC, file_id DESC) = 1
)
SELECT dataset, sample_label, chem_id, time_h, study,
       coalesce(avg(reading) FILTER (metric = 'fit_auc'), max(fit_auc)) AS fit_auc,
       coalesce(avg(reading) FILTER (metric = 'fit_ic50'), max(fit_ic50)) AS fit_ic50,
       coalesce(avg(reading) FILTER (metric = 'fit_r2'), max(fit_r2)) AS fit_r2,
       coalesce(avg(reading) FILTER (metric = 'fit_ec50se'), max(fit_ec50se)) AS fit_ec50se,
       coalesce(avg(reading) FILTER (metric = 'fit_einf'), max(fit_einf)) AS fit_einf,
       coalesce(avg(reading) FILTER (metric = 'fit_hs'), max(fit_hs)) AS fit_hs,
       coalesce(avg(reading) FILTER (metric = 'aac'), max(aac)) AS aac,
       coalesce(avg(reading) FILTER (metric = 'auc'), max(auc)) AS auc,
       coalesce(avg(reading) FILTER (metric = 'dss'), max(dss)) AS dss,
       CASE WHEN count(row_index) = 0 THEN 'added' WHEN count(metric) > 0 THEN 'updated' ELSE 'kept' END AS change_type
FROM (FROM response_table UNION ALL BY NAME FROM revisions)
GROUP BY dataset, sample_label, chem_id, time_h, study
