-- uses: omics_rows
WITH cells AS (
    SELECT kind, sample_id, dataset, dataset_ord, owner_ord, entrez_id,
           avg(reading) FILTER (isfinite(reading) AND entrez_id <> 0) AS mean
    FROM omics_rows GROUP BY ALL
), compared AS (
    SELECT kind, sample_id, lost.dataset, datasets.dataset AS owner, lost.mean,
           if(kept.mean IS NULL, NULL, lost.mean) AS x, if(lost.mean IS NULL, NULL, kept.mean) AS y
    FROM (FROM cells WHERE dataset_ord <> owner_ord) lost
    LEFT JOIN (FROM cells WHERE dataset_ord = owner_ord) kept USING (kind, sample_id, entrez_id)
    JOIN datasets ON datasets.dataset_ord = lost.owner_ord
)
SELECT kind, sample_id, dataset, owner, count(x) AS n_shared, count(mean) - count(x) AS n_lost,
       avg(abs(x - y)) AS mean_abs_difference,
       if(count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson
FROM compared
GROUP BY ALL
