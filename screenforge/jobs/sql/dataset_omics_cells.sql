-- uses: omics_rows
SELECT kind, dataset, sample_id, entrez_id, avg(usable) AS reading, count(usable) AS n_readings
FROM (SELECT *, if(isnan(reading), NULL, reading) AS usable FROM omics_rows)
GROUP BY ALL
