-- uses: response_rows
WITH labelled AS (FROM response_rows WHERE isfinite(auc) AND chem_id IS NOT NULL),
errors AS (
    SELECT s.dataset AS source_dataset, t.dataset AS target_dataset, auc, drug_mean,
           auc - coalesce(drug_mean, source_mean) AS miss
    FROM labelled t
    JOIN (SELECT dataset, avg(auc) AS source_mean FROM labelled GROUP BY ALL) s ON s.dataset <> t.dataset
    LEFT JOIN (SELECT dataset, chem_id, avg(auc) AS drug_mean FROM labelled GROUP BY ALL) d
           ON d.dataset = s.dataset AND d.chem_id = t.chem_id
)
SELECT source_dataset, target_dataset, count(*) AS n_rows, count(drug_mean) AS n_known_drug,
       sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae,
       if(min(auc) < max(auc), 1 - avg(miss ^ 2) / var_pop(auc), NULL) AS r2
FROM errors
GROUP BY ALL
