-- uses: finite_expression
SELECT entrez_id,
       row_number() OVER (PARTITION BY entrez_id
                          ORDER BY round(abs(pearson), 9) DESC, other_entrez_id)::INTEGER AS neighbor_rank,
       other_entrez_id, n_samples, pearson
FROM (SELECT a.entrez_id, b.entrez_id AS other_entrez_id, count(*) AS n_samples, corr(a.reading, b.reading) AS pearson
      FROM finite_expression a JOIN finite_expression b USING (sample_id)
      WHERE a.entrez_id <> b.entrez_id
      GROUP BY ALL HAVING n_samples >= 10 AND min(a.reading) < max(a.reading) AND min(b.reading) < max(b.reading))
QUALIFY neighbor_rank <= 10
