-- uses: merged_mutations
SELECT entrez_id, mutation, count(*) AS approx_samples
FROM merged_mutations
WHERE entrez_id <> 0
GROUP BY ALL
HAVING count(*) >= 2 AND 50 * count(*) >= (SELECT count(DISTINCT sample_id) FROM merged_mutations WHERE entrez_id <> 0)
