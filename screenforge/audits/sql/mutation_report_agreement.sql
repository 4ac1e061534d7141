-- uses: mutation_rows
WITH profiles AS (
    SELECT dataset, dataset_ord, sample_id, list(DISTINCT entrez_id || ':' || mutation) AS variants
    FROM mutation_rows WHERE mutation IS NOT NULL GROUP BY ALL
)
SELECT a.dataset AS dataset_a, b.dataset AS dataset_b, count(*) AS n_samples,
       sum(len(list_intersect(a.variants, b.variants)))::BIGINT AS n_both,
       sum(len(a.variants))::BIGINT - n_both AS n_only_a,
       sum(len(b.variants))::BIGINT - n_both AS n_only_b,
       n_both / (n_both + n_only_a + n_only_b) AS jaccard
FROM profiles a JOIN profiles b USING (sample_id)
WHERE a.dataset_ord < b.dataset_ord
GROUP BY a.dataset, b.dataset
