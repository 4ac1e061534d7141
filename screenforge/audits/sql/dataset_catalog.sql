WITH sizes AS (
    SELECT dataset, count(e) AS n_experiments, count(g) AS n_genes, count(t) AS n_transcriptomics,
           count(c) AS n_copy_number, count(m) AS n_mutations, count(d) AS n_drugs
    FROM (SELECT dataset FROM datasets
          UNION ALL BY NAME SELECT dataset, 1 AS e FROM experiments
          UNION ALL BY NAME SELECT dataset, 1 AS g FROM genes
          UNION ALL BY NAME SELECT dataset, 1 AS t FROM transcriptomics
          UNION ALL BY NAME SELECT dataset, 1 AS c FROM copy_number
          UNION ALL BY NAME SELECT dataset, 1 AS m FROM mutations
          UNION ALL BY NAME SELECT dataset, 1 AS d FROM drugs)
    GROUP BY ALL
)
SELECT dataset, dataset_ord, sizes.* EXCLUDE (dataset),
       dataset_ord IS NOT NULL AND n_experiments > 0 AS in_benchmark,
       coalesce(dataset_ord = min(dataset_ord) OVER (), false) AS gene_source
FROM sizes LEFT JOIN datasets USING (dataset)
