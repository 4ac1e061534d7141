-- uses: omics_rows
SELECT kind, sample_id, entrez_id, dataset, avg(reading) AS reading, count(*) AS n_readings
FROM omics_rows
WHERE dataset_ord = owner_ord AND NOT isnan(omics_rows.reading)
GROUP BY ALL
