-- uses: response_rows
SELECT dataset, study, time_h AS from_time_h, to_time_h, count(*) AS n_pairs, avg(auc) AS mean_auc_before,
       avg(next_auc) AS mean_auc_after, count(*) FILTER (auc - next_auc > 1e-9) AS n_stronger
FROM (SELECT *, lead(time_h) OVER series AS to_time_h, lead(auc) OVER series AS next_auc
      FROM response_rows
      WHERE isfinite(auc) AND chem_id IS NOT NULL AND time_h IS NOT NULL
      WINDOW series AS (PARTITION BY dataset, sample_id, chem_id, study ORDER BY time_h))
WHERE to_time_h IS NOT NULL
GROUP BY ALL
