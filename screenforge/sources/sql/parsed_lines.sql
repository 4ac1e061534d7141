-- uses: screened_files
WITH raw AS (
    SELECT file_id, dataset, kind, received_at, sep, header_line, names, required,
           unnest(range(1, len(lines) + 1))::INTEGER AS line_no,
           regexp_replace(unnest(lines), '\r$', '') AS line_text
    FROM (SELECT *, string_split(file_text, chr(10)) AS lines FROM screened_files WHERE verdict <> 'rejected')
), split AS (
    SELECT *, regexp_extract_all(line_text || sep, '("(?:[^"]|"")*"|[^' || sep || ']*)' || sep, 1) AS quoted
    FROM raw
    WHERE line_no > 1 AND line_text <> ''
), unquoted AS (
    SELECT *, [if(field IN ('', 'NA', 'NaN'), NULL, field)
               FOR field IN [if(starts_with(q, '"'), replace(q[2:-2], '""', '"'), q) FOR q IN quoted]] AS fields
    FROM split
), numbers AS (
    SELECT *, [if(list_contains(required, name), fields[list_position(names, name)], NULL)
               FOR name IN ['sample_id', 'entrez_id', 'time_h', 'reading']] AS texts
    FROM unquoted
), typed AS (
    SELECT *, [if(regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), try_cast(t AS DOUBLE), NULL)
               FOR t IN texts] AS doubles,
           try_cast(trunc(doubles[1]) AS BIGINT) AS sample_id,
           try_cast(trunc(doubles[2]) AS BIGINT) AS entrez_id,
           try_cast(trunc(doubles[3]) AS BIGINT) AS time_h,
           if(isfinite(doubles[4]), doubles[4], NULL) AS reading
    FROM numbers
)
SELECT file_id, dataset, kind, received_at, line_no, line_text, sample_id, entrez_id, time_h, reading,
       fields[list_position(names, 'drug_id')] AS drug_id,
       fields[list_position(names, 'study')] AS study,
       fields[list_position(names, 'metric')] AS metric,
       fields[list_position(names, 'mutation')] AS mutation,
       fields[list_position(names, 'chem_name')] AS chem_name,
       fields[list_position(names, 'smiles')] AS smiles,
       CASE WHEN line_text = header_line THEN 'repeated_header'
            WHEN len(quoted) <> len(names)
              OR len([q FOR q IN quoted IF starts_with(q, '"') AND NOT regexp_full_match(q, '"([^"]|"")*"')]) > 0
            THEN 'field_count'
            WHEN list_count(texts) <> list_count([sample_id, entrez_id, time_h, reading]) THEN 'bad_number'
            WHEN kind <> 'drugs' AND sample_id IS NULL THEN 'no_sample' END AS reason
FROM typed
