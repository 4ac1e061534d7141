-- uses: pooled_scores, merged_mutations
WITH mutated AS (
    SELECT DISTINCT sample_id, entrez_id, true AS hit FROM merged_mutations WHERE entrez_id <> 0
), tested AS (
    SELECT drug_id, entrez_id FROM pooled_scores JOIN mutated USING (sample_id) GROUP BY ALL HAVING count(*) >= 5
), grouped AS (
    SELECT drug_id, entrez_id, if(hit, score, NULL) AS m, if(hit, NULL, score) AS w
    FROM tested JOIN pooled_scores USING (drug_id) LEFT JOIN mutated USING (sample_id, entrez_id)
    WHERE sample_id IN (SELECT sample_id FROM merged_mutations)
)
SELECT drug_id, entrez_id, count(m) AS n_mutated, count(w) AS n_wild, avg(m) AS mean_mutated, avg(w) AS mean_wild,
       if(min(m) < max(m) OR min(w) < max(w),
          (avg(m) - avg(w)) / sqrt(var_samp(m) / count(m) + var_samp(w) / count(w)), NULL) AS welch_t
FROM grouped
GROUP BY ALL HAVING n_wild >= 5
