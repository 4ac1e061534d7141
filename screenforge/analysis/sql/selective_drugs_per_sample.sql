-- uses: pooled_scores
WITH norms AS (
    SELECT drug_id, avg(score) AS mean, stddev_samp(score) AS sd
    FROM pooled_scores GROUP BY ALL HAVING count(*) >= 5 AND min(score) < max(score)
)
SELECT sample_id,
       row_number() OVER (PARTITION BY sample_id ORDER BY round((score - mean) / sd, 9), drug_id)::INTEGER AS drug_rank,
       drug_id, score, (score - mean) / sd AS z_score
FROM pooled_scores JOIN norms USING (drug_id)
QUALIFY drug_rank <= 5
