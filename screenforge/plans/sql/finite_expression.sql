-- uses: merged_omics_cells
SELECT * FROM merged_omics_cells WHERE kind = 'transcriptomics' AND entrez_id <> 0 AND isfinite(reading)
