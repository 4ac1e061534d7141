-- uses: merged_omics_cells
SELECT * EXCLUDE (kind) FROM merged_omics_cells WHERE kind = 'transcriptomics'
