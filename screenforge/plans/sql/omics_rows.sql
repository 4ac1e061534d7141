-- uses: contributors
SELECT *, min(dataset_ord) OVER (PARTITION BY kind, sample_id) AS owner_ord
FROM (SELECT 'transcriptomics' AS kind, * FROM transcriptomics
      UNION ALL BY NAME
      SELECT 'copy_number' AS kind, * FROM copy_number)
JOIN contributors USING (dataset)
WHERE entrez_id IS NOT NULL
