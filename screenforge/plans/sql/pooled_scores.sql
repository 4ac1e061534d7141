-- uses: auc_readings
SELECT sample_id, drug_id, avg(reading) AS score FROM auc_readings GROUP BY ALL
