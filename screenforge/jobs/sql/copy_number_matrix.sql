-- uses: matrix_values
SELECT sample_label, sample_pos, gene_pos, entrez_id, gene_symbol, ensembl_gene_id, cell AS copy_ratio
FROM matrix_values
WHERE matrix = 'copy_number'
