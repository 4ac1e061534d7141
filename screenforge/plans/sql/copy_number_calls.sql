-- uses: merged_omics_cells
SELECT sample_id, entrez_id,
       CASE WHEN reading < 0 THEN NULL
            WHEN reading <= 0.5210507 THEN -2
            WHEN reading <= 0.7311832 THEN -1
            WHEN reading <= 1.214125 THEN 0
            WHEN reading <= 1.422233 THEN 1
            WHEN reading <= 2 THEN 2 END AS cn_call
FROM merged_omics_cells
WHERE kind = 'copy_number'
