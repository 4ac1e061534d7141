WITH split AS (
    SELECT *, if(ends_with(file_name, '.tsv'), chr(9), ',') AS sep,
           regexp_replace(split_part(coalesce(file_text, ''), chr(10), 1), '^\x{FEFF}|\r$', '', 'g') AS header_line,
           CASE WHEN kind = 'experiments' THEN ['sample_id', 'drug_id', 'time_h', 'study', 'metric', 'reading']
                WHEN kind IN ('transcriptomics', 'copy_number') THEN ['sample_id', 'entrez_id', 'reading']
                WHEN kind = 'mutations' THEN ['sample_id', 'entrez_id', 'mutation']
                WHEN kind = 'drugs' THEN ['drug_id', 'smiles'] END AS required
    FROM download_files
), named AS (
    SELECT *, [regexp_replace(field, '^"(.*)"$', '\1')
               FOR field IN regexp_extract_all(header_line || sep, '("(?:[^"]|"")*"|[^' || sep || ']*)' || sep, 1)
              ] AS names
    FROM split
), checked AS (
    SELECT *, [name FOR name IN required IF NOT list_contains(names, name)] AS missing FROM named
)
SELECT *, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       CASE WHEN len(missing) = 0 THEN 'ok'
            WHEN list_has_all(['time_h', 'study'], missing) THEN 'no_splits'
            ELSE 'rejected' END AS verdict
FROM checked
