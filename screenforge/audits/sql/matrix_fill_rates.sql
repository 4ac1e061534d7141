-- uses: matrix_samples, matrix_values
SELECT matrix, sample_label, owner, count(reading) AS n_measured, count(cell) - count(reading) AS n_filled,
       n_filled / nullif(count(cell), 0) AS fill_rate
FROM matrix_samples LEFT JOIN matrix_values USING (matrix, sample_label, owner)
WHERE matrix <> 'mutation_count'
GROUP BY matrix, sample_label, owner
