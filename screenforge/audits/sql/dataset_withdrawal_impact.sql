-- uses: contributors, response_rows, omics_rows, merged_mutations
WITH samples AS (
    SELECT arg_min(dataset, dataset_ord) AS dataset, count(DISTINCT dataset) AS n
    FROM omics_rows WHERE kind = 'transcriptomics' GROUP BY sample_id
), structures AS (
    SELECT min(dataset) AS dataset, count(DISTINCT dataset) AS n
    FROM drugs JOIN contributors USING (dataset)
    WHERE drug_id IS NOT NULL AND smiles IS NOT NULL GROUP BY drug_id, smiles
)
SELECT dataset,
       (SELECT count(*) FROM response_rows WHERE dataset = c.dataset) AS n_response_rows,
       (SELECT count(*) FROM samples WHERE dataset = c.dataset AND n = 1) AS n_expression_lost,
       (SELECT count(*) FROM samples WHERE dataset = c.dataset AND n > 1) AS n_expression_reassigned,
       (SELECT count(*) FROM merged_mutations WHERE origins = c.dataset) AS n_mutations_lost,
       (SELECT count(*) FROM structures WHERE dataset = c.dataset AND n = 1) AS n_structures_lost
FROM contributors c
