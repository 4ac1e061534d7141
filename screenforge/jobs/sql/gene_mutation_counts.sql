-- uses: mutation_rows
SELECT sample_id, entrez_id, count(DISTINCT mutation) AS n_mutations FROM mutation_rows GROUP BY ALL
