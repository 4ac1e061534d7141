WITH RECURSIVE listed AS (
    FROM drugs JOIN datasets USING (dataset) WHERE drug_id IS NOT NULL
), aliases AS (
    SELECT drug_id, 'structure' AS kind, smiles AS alias FROM listed
    UNION
    SELECT drug_id, 'name', translate(trim(chem_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM listed
), links AS (
    SELECT DISTINCT a.drug_id AS near, b.drug_id AS far FROM aliases a JOIN aliases b USING (kind, alias) WHERE alias <> ''
), reached(drug_id, other) AS (
    SELECT DISTINCT drug_id, drug_id FROM listed
    UNION
    SELECT drug_id, far FROM reached JOIN links ON other = near
)
SELECT drug_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
