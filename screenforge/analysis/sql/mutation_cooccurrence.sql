-- uses: merged_mutations
WITH mutated AS (
    SELECT *, count(*) OVER (PARTITION BY entrez_id) AS n, count(DISTINCT sample_id) OVER () AS total
    FROM (SELECT DISTINCT sample_id, entrez_id FROM merged_mutations WHERE entrez_id <> 0)
)
SELECT a.entrez_id AS gene_a, b.entrez_id AS gene_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       count(*) * total / (a.n * b.n) AS lift
FROM mutated a JOIN mutated b USING (sample_id, total)
WHERE a.entrez_id < b.entrez_id
GROUP BY a.entrez_id, b.entrez_id, a.n, b.n, total HAVING n_both >= 5 AND 100 * n_both >= total
