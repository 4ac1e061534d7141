-- uses: response_rows, matrix_samples, drug_smiles_table
SELECT row_index, dataset, r.sample_label, chem_id, auc, smiles,
       e.sample_pos AS expression_pos, c.sample_pos AS copy_number_pos, m.sample_pos AS mutation_pos
FROM response_rows r
JOIN (SELECT chem_id, min(smiles) AS smiles FROM drug_smiles_table GROUP BY ALL) USING (chem_id)
JOIN (FROM matrix_samples WHERE matrix = 'expression') e USING (sample_id)
LEFT JOIN (FROM matrix_samples WHERE matrix = 'copy_number') c USING (sample_id)
LEFT JOIN (FROM matrix_samples WHERE matrix = 'mutation_count') m USING (sample_id)
WHERE isfinite(auc)
