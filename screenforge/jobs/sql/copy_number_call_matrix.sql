-- uses: matrix_samples, read_matrix_file
SELECT sample_label, sample_pos, string_agg(coalesce(cn_call::VARCHAR, ''), ',' ORDER BY gene_pos) AS cells
FROM matrix_samples LEFT JOIN read_matrix_file USING (sample_label)
WHERE matrix = 'copy_number'
GROUP BY ALL
