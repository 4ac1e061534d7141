SELECT dataset, week_start, count(*) FILTER (NOT late) AS n_rows, count(*) FILTER (late) AS n_late,
       count(*) FILTER (NOT late AND (reading IS NULL OR isnan(reading))) AS n_missing,
       count(DISTINCT sample_id) FILTER (NOT late) AS n_samples,
       avg(reading) FILTER (NOT late AND metric = 'auc' AND isfinite(reading)) AS mean_auc
FROM (SELECT *, date_trunc('week', make_timestamp(epoch_us(measured_at)))::DATE AS week_start,
             epoch_us(received_at) - epoch_us(measured_at) > 168 * 3600000000 AS late
      FROM experiments JOIN datasets USING (dataset)
      WHERE measured_at IS NOT NULL)
GROUP BY ALL
