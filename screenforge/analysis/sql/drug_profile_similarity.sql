-- uses: pooled_scores
SELECT drug_id,
       row_number() OVER (PARTITION BY drug_id ORDER BY round(pearson, 9) DESC, other_drug_id)::INTEGER AS neighbor_rank,
       other_drug_id, n_samples, pearson
FROM (SELECT a.drug_id, b.drug_id AS other_drug_id, count(*) AS n_samples, corr(a.score, b.score) AS pearson
      FROM pooled_scores a JOIN pooled_scores b USING (sample_id)
      WHERE a.drug_id <> b.drug_id
      GROUP BY ALL HAVING n_samples >= 10 AND min(a.score) < max(a.score) AND min(b.score) < max(b.score))
QUALIFY neighbor_rank <= 5
