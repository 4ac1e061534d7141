-- uses: omics_rows, mutation_rows
SELECT if(kind = 'copy_number', kind, 'expression') AS matrix, sample_id,
       'SAMPLE_ID_' || sample_id AS sample_label, dataset AS owner,
       row_number() OVER (PARTITION BY kind ORDER BY dataset_ord, sample_id) - 1 AS sample_pos
FROM (SELECT DISTINCT kind, sample_id, dataset, dataset_ord FROM omics_rows WHERE dataset_ord = owner_ord)
UNION ALL
SELECT 'mutation_count', sample_id, 'SAMPLE_ID_' || sample_id, NULL,
       row_number() OVER (ORDER BY sample_id::VARCHAR) - 1
FROM (SELECT DISTINCT sample_id FROM mutation_rows)
