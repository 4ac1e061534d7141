-- uses: parsed_lines
SELECT file_id, line_no, dataset, drug_id, chem_name, smiles
FROM parsed_lines JOIN datasets USING (dataset)
WHERE kind = 'drugs' AND reason IS NULL
