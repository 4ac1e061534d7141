-- uses: metric_readings
SELECT dataset, study, metric, count(*) AS n_groups, sum(n)::BIGINT AS n_readings,
       sqrt(sum(variance * (n - 1)) / sum(n - 1)) AS pooled_sd, max(spread) AS max_range
FROM (SELECT dataset, sample_id, drug_id, time_h, study, metric,
             count(*) AS n, var_samp(reading) AS variance, max(reading) - min(reading) AS spread
      FROM (SELECT DISTINCT * FROM metric_readings WHERE isfinite(reading))
      GROUP BY ALL HAVING n >= 2)
GROUP BY ALL
