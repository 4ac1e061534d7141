-- uses: merged_mutations, copy_number_calls
SELECT entrez_id, count(DISTINCT sample_id) FILTER (mutation IS NOT NULL) AS n_mutated,
       count(*) FILTER (mutation IS NULL) AS n_measured,
       count(*) FILTER (cn_call = -2) AS n_deep_loss, count(*) FILTER (cn_call = -1) AS n_loss,
       count(*) FILTER (cn_call = 1) AS n_gain, count(*) FILTER (cn_call = 2) AS n_amplified,
       count(*) FILTER (mutation IS NULL AND cn_call IS NULL) AS n_out_of_range,
       count(DISTINCT sample_id) FILTER (mutation IS NOT NULL OR cn_call IN (-2, 2)) AS n_altered
FROM (FROM merged_mutations UNION ALL BY NAME FROM copy_number_calls)
WHERE entrez_id <> 0
GROUP BY ALL
