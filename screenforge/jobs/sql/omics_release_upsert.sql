-- uses: contributors, omics_rows, parsed_lines
WITH newest AS (
    FROM (SELECT kind, dataset, dataset_ord, sample_id, entrez_id, reading FROM omics_rows
          UNION ALL BY NAME
          FROM parsed_lines JOIN contributors USING (dataset)
          WHERE kind IN ('transcriptomics', 'copy_number') AND reason IS NULL AND entrez_id IS NOT NULL)
    QUALIFY rank() OVER (PARTITION BY kind, sample_id ORDER BY dataset_ord, received_at DESC, file_id DESC) = 1
), cells AS (
    SELECT kind, sample_id, dataset, file_id IS NOT NULL AS from_download, entrez_id,
           avg(reading) FILTER (NOT isnan(reading)) AS gene_mean
    FROM newest GROUP BY ALL
), earlier AS (
    SELECT kind, sample_id, arg_min(dataset, dataset_ord) AS previous_dataset FROM omics_rows GROUP BY ALL
)
SELECT kind, sample_id, dataset, previous_dataset, from_download,
       count(gene_mean) AS n_genes, avg(gene_mean) AS mean_reading
FROM cells LEFT JOIN earlier USING (kind, sample_id)
GROUP BY ALL
