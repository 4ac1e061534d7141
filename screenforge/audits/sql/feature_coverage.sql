-- uses: response_rows, matrix_samples, drug_smiles_table
SELECT dataset, study, count(*) AS n_rows, count(*) FILTER (e) AS n_expression,
       count(*) FILTER (c) AS n_copy_number, count(*) FILTER (m) AS n_mutations,
       count(*) FILTER (s) AS n_structure, count(*) FILTER (e AND c AND m AND s) AS n_complete
FROM (SELECT dataset, study,
             sample_id IN (SELECT sample_id FROM matrix_samples WHERE matrix = 'expression') AS e,
             sample_id IN (SELECT sample_id FROM matrix_samples WHERE matrix = 'copy_number') AS c,
             sample_id IN (SELECT sample_id FROM matrix_samples WHERE matrix = 'mutation_count') AS m,
             chem_id IN (SELECT chem_id FROM drug_smiles_table) AS s
      FROM response_rows)
GROUP BY ALL
