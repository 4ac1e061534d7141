-- uses: matrix_samples, matrix_values
SELECT sample_label, sample_pos, coalesce(string_agg(cell::BIGINT, ',' ORDER BY gene_pos), '') AS cells
FROM matrix_samples LEFT JOIN matrix_values USING (matrix, sample_label, sample_pos)
WHERE matrix = 'mutation_count'
GROUP BY ALL
