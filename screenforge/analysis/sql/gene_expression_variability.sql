-- uses: finite_expression, gene_reference
SELECT entrez_id, (SELECT min(gene_symbol) FROM gene_reference WHERE entrez_id = e.entrez_id) AS gene_symbol,
       count(*) AS n_samples, avg(reading) AS mean_reading, var_samp(reading) AS variance,
       row_number() OVER (ORDER BY round(var_samp(reading), 9) DESC, entrez_id)::INTEGER AS variance_rank
FROM finite_expression e
GROUP BY entrez_id HAVING n_samples >= 2
