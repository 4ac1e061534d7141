-- uses: mutation_rows
SELECT sample_id, entrez_id, mutation,
       string_agg(dataset, ',' ORDER BY dataset_ord) AS origins, sum(n)::BIGINT AS n_reports
FROM (SELECT sample_id, entrez_id, mutation, dataset, dataset_ord, count(*) AS n
      FROM mutation_rows WHERE mutation IS NOT NULL GROUP BY ALL)
GROUP BY ALL
