-- uses: finite_expression, merged_omics_cells
SELECT entrez_id, count(*) AS n_samples,
       if(min(c.reading) < max(c.reading) AND min(e.reading) < max(e.reading), corr(e.reading, c.reading), NULL) AS pearson,
       if(min(c.reading) < max(c.reading), regr_slope(e.reading, c.reading), NULL) AS slope
FROM finite_expression e JOIN merged_omics_cells c USING (sample_id, entrez_id)
WHERE c.kind = 'copy_number' AND isfinite(c.reading)
GROUP BY ALL HAVING n_samples >= 10
