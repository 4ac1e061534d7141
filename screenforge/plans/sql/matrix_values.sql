-- uses: matrix_samples, matrix_gene_axes, merged_omics_cells, merged_mutations
WITH measured AS (
    SELECT if(kind = 'copy_number', kind, 'expression') AS matrix, sample_id, entrez_id, reading
    FROM merged_omics_cells
    UNION ALL
    SELECT 'mutation_count', sample_id, entrez_id, count(*) FROM merged_mutations GROUP BY ALL
)
SELECT *, coalesce(reading, if(matrix = 'copy_number', 1, 0)) AS cell
FROM matrix_samples
JOIN matrix_gene_axes USING (matrix)
LEFT JOIN measured USING (matrix, sample_id, entrez_id)
