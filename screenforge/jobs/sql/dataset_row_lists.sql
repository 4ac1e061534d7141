-- uses: response_rows
SELECT k.dataset, r.row_index, r.dataset AS source_dataset
FROM (SELECT DISTINCT dataset, sample_id, drug_id, time_h, study FROM experiments JOIN datasets USING (dataset)) k
JOIN response_rows r
  ON k.sample_id = r.sample_id AND k.drug_id IS NOT DISTINCT FROM r.chem_id
 AND k.time_h IS NOT DISTINCT FROM r.time_h AND k.study IS NOT DISTINCT FROM r.study
