-- uses: contributors
WITH held AS (SELECT DISTINCT dataset, sample_id, drug_id, time_h, study FROM experiments),
items AS (
    SELECT DISTINCT dataset, 'sample' AS level, [sample_id::VARCHAR] AS item FROM held
    UNION SELECT dataset, 'drug', [drug_id] FROM held WHERE drug_id IS NOT NULL
    UNION SELECT dataset, 'pair', [sample_id::VARCHAR, drug_id] FROM held WHERE drug_id IS NOT NULL
    UNION SELECT dataset, 'key', [sample_id::VARCHAR, drug_id, time_h::VARCHAR, study] FROM held
), common AS (
    SELECT a.dataset AS x, b.dataset AS y, level FROM items a JOIN items b USING (level, item)
)
SELECT a.dataset AS dataset_a, b.dataset AS dataset_b,
       count(*) FILTER (level = 'sample') AS n_samples, count(*) FILTER (level = 'drug') AS n_drugs,
       count(*) FILTER (level = 'pair') AS n_pairs, count(*) FILTER (level = 'key') AS n_keys
FROM contributors a
JOIN contributors b ON a.dataset_ord < b.dataset_ord
LEFT JOIN common ON x = a.dataset AND y = b.dataset
GROUP BY ALL
