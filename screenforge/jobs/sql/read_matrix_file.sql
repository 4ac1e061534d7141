-- uses: matrix_values, copy_number_calls
SELECT sample_label, gene_pos, entrez_id, nullif(gene_symbol, '') AS gene_symbol,
       nullif(ensembl_gene_id, '') AS ensembl_gene_id, if(reading IS NULL, 0, cn_call) AS cn_call
FROM matrix_values LEFT JOIN copy_number_calls USING (sample_id, entrez_id)
WHERE matrix = 'copy_number'
