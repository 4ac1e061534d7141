-- uses: contributors
SELECT DISTINCT drug_id AS chem_id, smiles
FROM drugs JOIN contributors USING (dataset)
WHERE drug_id IS NOT NULL AND smiles IS NOT NULL
