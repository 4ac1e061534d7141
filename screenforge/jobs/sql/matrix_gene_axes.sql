-- uses: omics_rows, mutation_rows, gene_reference
SELECT matrix, (row_number() OVER (PARTITION BY matrix ORDER BY entrez_id, gene_symbol) - 1)::INTEGER AS gene_pos,
       entrez_id, gene_symbol, ensembl_gene_id
FROM (SELECT if(kind = 'copy_number', kind, 'expression') AS matrix, entrez_id FROM omics_rows
      UNION
      SELECT 'mutation_count', entrez_id FROM mutation_rows)
LEFT JOIN gene_reference USING (entrez_id)
WHERE NOT (matrix = 'expression' AND entrez_id = 0) AND NOT (matrix = 'mutation_count' AND gene_symbol IS NULL)
