-- uses: screened_files
SELECT file_id, dataset, kind, missing_columns, verdict FROM screened_files
