-- uses: response_rows, drug_smiles_table
SELECT chem_id, count(dataset) AS n_response_rows, count(DISTINCT dataset) AS n_datasets,
       count(smiles) AS n_structures, count(DISTINCT twin) AS n_twins
FROM (SELECT chem_id, dataset FROM response_rows WHERE chem_id IS NOT NULL
      UNION ALL BY NAME FROM drug_smiles_table
      UNION ALL BY NAME SELECT a.chem_id, b.chem_id AS twin
                        FROM drug_smiles_table a JOIN drug_smiles_table b USING (smiles)
                        WHERE a.chem_id <> b.chem_id)
GROUP BY ALL
