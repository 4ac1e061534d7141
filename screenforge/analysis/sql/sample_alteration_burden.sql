-- uses: merged_mutations, copy_number_calls
SELECT *
FROM (SELECT sample_id, count(*) AS n_mutations, count(DISTINCT entrez_id) AS n_mutated_genes,
             cume_dist() OVER (ORDER BY count(*)) AS burden_percentile
      FROM merged_mutations WHERE entrez_id <> 0 GROUP BY sample_id)
FULL JOIN (SELECT sample_id, count(*) AS n_measured, avg((cn_call IS DISTINCT FROM 0)::INTEGER) AS altered_share
           FROM copy_number_calls WHERE entrez_id <> 0 GROUP BY sample_id) USING (sample_id)
