SELECT entrez_id, gene_symbol, other_id AS ensembl_gene_id
FROM genes
WHERE dataset = (SELECT arg_min(dataset, dataset_ord) FROM datasets) AND other_id_source = 'ensembl_gene'
QUALIFY row_number() OVER (PARTITION BY entrez_id, gene_symbol ORDER BY src_pos) = 1
