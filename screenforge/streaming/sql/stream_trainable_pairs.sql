-- uses: auc_readings, omics_rows
SELECT sample_id, drug_id, label_at, profile_at, greatest(label_at, profile_at) AS ready_at
FROM (SELECT sample_id, drug_id, min(received_at) AS label_at FROM auc_readings GROUP BY ALL)
JOIN (SELECT sample_id, min(received_at) AS profile_at
      FROM omics_rows
      WHERE kind = 'transcriptomics' AND isfinite(reading) AND entrez_id <> 0
      GROUP BY ALL) USING (sample_id)
