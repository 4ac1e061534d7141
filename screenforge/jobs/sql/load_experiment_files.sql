-- uses: parsed_lines
SELECT file_id, line_no, dataset, sample_id, drug_id, time_h, study, metric, reading
FROM parsed_lines JOIN datasets USING (dataset)
WHERE kind = 'experiments' AND reason IS NULL
