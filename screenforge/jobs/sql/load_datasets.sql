-- uses: screened_files, parsed_lines
SELECT dataset, kind, count(DISTINCT file_id) AS n_files,
       count(DISTINCT file_id) FILTER (verdict = 'rejected') AS n_rejected_files,
       count(reason) AS n_bad_lines,
       count(line_no) FILTER (reason IS NULL) AS n_rows,
       count(DISTINCT sample_id) FILTER (reason IS NULL) AS n_samples,
       count(DISTINCT entrez_id) FILTER (reason IS NULL) AS n_genes,
       sum(reading) FILTER (reason IS NULL) AS reading_sum
FROM screened_files JOIN datasets USING (dataset) LEFT JOIN parsed_lines USING (file_id, dataset, kind)
GROUP BY ALL
