-- uses: pooled_scores, finite_expression
SELECT drug_id,
       row_number() OVER (PARTITION BY drug_id ORDER BY round(abs(pearson), 9) DESC, entrez_id)::INTEGER AS gene_rank,
       entrez_id, n_samples, pearson, slope
FROM (SELECT drug_id, entrez_id, count(*) AS n_samples, corr(score, reading) AS pearson,
             regr_slope(score, reading) AS slope
      FROM pooled_scores JOIN finite_expression USING (sample_id)
      GROUP BY ALL HAVING n_samples >= 10 AND min(score) < max(score) AND min(reading) < max(reading))
QUALIFY gene_rank <= 10
