SELECT * FROM experiments JOIN datasets USING (dataset)
WHERE metric = 'auc' AND isfinite(reading) AND drug_id IS NOT NULL
