SELECT *, CASE WHEN NOT isnan(reading) THEN reading END AS usable
FROM experiments JOIN datasets USING (dataset)
WHERE metric IN ('fit_auc', 'fit_ic50', 'fit_r2', 'fit_ec50se', 'fit_einf', 'fit_hs', 'aac', 'auc', 'dss')
