-- uses: finite_expression
SELECT entrez_id, count(*) AS n_samples, count(DISTINCT dataset) AS n_datasets,
       max(dataset_mean) - min(dataset_mean) AS mean_spread,
       if(min(reading) < max(reading),
          sum((dataset_mean - gene_mean) ^ 2) / sum((reading - gene_mean) ^ 2), NULL) AS dataset_share
FROM (SELECT *, avg(reading) OVER (PARTITION BY entrez_id, dataset) AS dataset_mean,
                avg(reading) OVER (PARTITION BY entrez_id) AS gene_mean
      FROM finite_expression)
GROUP BY ALL HAVING n_datasets >= 2
