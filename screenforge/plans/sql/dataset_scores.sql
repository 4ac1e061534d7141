-- uses: auc_readings
SELECT dataset, dataset_ord, sample_id, drug_id, avg(reading) AS score FROM auc_readings GROUP BY ALL
