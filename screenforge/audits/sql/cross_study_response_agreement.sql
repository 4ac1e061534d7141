-- uses: dataset_scores
WITH shared AS (
    SELECT a.dataset AS dataset_a, b.dataset AS dataset_b, a.score AS x, b.score AS y,
           row_number() OVER (PARTITION BY a.dataset, b.dataset ORDER BY a.score) AS x_place,
           row_number() OVER (PARTITION BY a.dataset, b.dataset ORDER BY b.score) AS y_place
    FROM dataset_scores a JOIN dataset_scores b USING (sample_id, drug_id)
    WHERE a.dataset_ord < b.dataset_ord
), ranked AS (
    SELECT *, avg(x_place) OVER (PARTITION BY dataset_a, dataset_b, round(x, 9)) AS x_rank,
              avg(y_place) OVER (PARTITION BY dataset_a, dataset_b, round(y, 9)) AS y_rank
    FROM shared
)
SELECT dataset_a, dataset_b, count(*) AS n_pairs, avg(x - y) AS mean_difference, sqrt(avg((x - y) ^ 2)) AS rmse,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x_rank) < max(x_rank) AND min(y_rank) < max(y_rank), corr(x_rank, y_rank), NULL) AS spearman
FROM ranked
GROUP BY ALL HAVING n_pairs >= 3
