-- uses: dataset_scores
SELECT dataset, drug_id, count(*) AS n_samples, avg(score) AS mean_score, stddev_samp(score) AS sd_score,
       quantile_cont(score, 0.25) AS q1_score, quantile_cont(score, 0.5) AS median_score,
       quantile_cont(score, 0.75) AS q3_score
FROM dataset_scores
GROUP BY ALL
