-- uses: metric_readings
SELECT row_number() OVER (ORDER BY dataset_ord, sample_id, drug_id, time_h, study) - 1 AS row_index,
       dataset, 'SAMPLE_ID_' || sample_id AS sample_label, drug_id AS chem_id, time_h, study,
       avg(usable) FILTER (metric = 'fit_auc') AS fit_auc,
       avg(usable) FILTER (metric = 'fit_ic50') AS fit_ic50,
       avg(usable) FILTER (metric = 'fit_r2') AS fit_r2,
       avg(usable) FILTER (metric = 'fit_ec50se') AS fit_ec50se,
       avg(usable) FILTER (metric = 'fit_einf') AS fit_einf,
       avg(usable) FILTER (metric = 'fit_hs') AS fit_hs,
       avg(usable) FILTER (metric = 'aac') AS aac,
       avg(usable) FILTER (metric = 'auc') AS auc,
       avg(usable) FILTER (metric = 'dss') AS dss,
       sample_id, count(*) AS n_rows,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM metric_readings
GROUP BY dataset_ord, dataset, sample_id, drug_id, time_h, study
