-- uses: contributors, gene_reference
WITH measured AS (
    SELECT kind, entrez_id, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples
    FROM (SELECT 'transcriptomics' AS kind, dataset, sample_id, entrez_id FROM transcriptomics
          UNION ALL SELECT 'copy_number', dataset, sample_id, entrez_id FROM copy_number
          UNION ALL SELECT 'mutations', dataset, sample_id, entrez_id FROM mutations)
    JOIN contributors USING (dataset)
    GROUP BY ALL
), elsewhere AS (
    SELECT entrez_id FROM genes JOIN datasets USING (dataset)
    WHERE dataset_ord > (SELECT min(dataset_ord) FROM datasets)
      AND other_id_source = 'ensembl_gene' AND gene_symbol IS NOT NULL
)
SELECT kind, entrez_id,
       CASE WHEN entrez_id IS NULL THEN 'no_id' WHEN entrez_id = 0 THEN 'sentinel' WHEN n IS NULL THEN 'unannotated'
            WHEN n > 1 THEN 'duplicated' WHEN symbol IS NULL THEN 'no_symbol' END AS problem,
       n_rows, n_samples, coalesce(entrez_id IN (FROM elsewhere), false) AS named_elsewhere
FROM measured
LEFT JOIN (SELECT entrez_id, count(*) AS n, min(gene_symbol) AS symbol FROM gene_reference GROUP BY ALL) USING (entrez_id)
WHERE problem IS NOT NULL
