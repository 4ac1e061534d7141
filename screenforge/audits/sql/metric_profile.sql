-- uses: metric_readings
SELECT dataset, metric, coalesce(metric IN (SELECT metric FROM metric_readings), false) AS in_response,
       count(*) AS n_rows, count(*) FILTER (reading IS NULL OR isnan(reading)) AS n_missing,
       min(finite) AS min_reading, max(finite) AS max_reading, avg(finite) AS mean_reading,
       stddev_samp(finite) AS sd_reading
FROM (SELECT *, if(isfinite(reading), reading, NULL) AS finite FROM experiments JOIN datasets USING (dataset))
GROUP BY GROUPING SETS ((dataset, metric), (metric))
