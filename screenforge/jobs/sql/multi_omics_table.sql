-- uses: matrix_values, copy_number_calls
SELECT sample_label, entrez_id, gene_symbol, e.cell AS expression, c.cell AS copy_ratio,
       if(c.reading IS NULL, 0, cn_call) AS cn_call, m.cell::INTEGER AS mutation_count
FROM (FROM matrix_values WHERE matrix = 'expression') e
JOIN (FROM matrix_values WHERE matrix = 'copy_number') c USING (sample_id, sample_label, entrez_id, gene_symbol)
JOIN (FROM matrix_values WHERE matrix = 'mutation_count') m USING (sample_id, sample_label, entrez_id, gene_symbol)
LEFT JOIN copy_number_calls USING (sample_id, entrez_id)
