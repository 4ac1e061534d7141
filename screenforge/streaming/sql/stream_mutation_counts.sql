-- uses: mutation_rows
SELECT sample_id, entrez_id, count(DISTINCT mutation) AS n_mutations, min(received_at) AS first_received_at
FROM mutation_rows
GROUP BY ALL
