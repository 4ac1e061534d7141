-- uses: screened_files, parsed_lines
WITH deliveries AS (
    SELECT dataset, kind, verdict, min(file_id) AS file_id, count(*) AS n_sent
    FROM screened_files JOIN datasets USING (dataset)
    GROUP BY dataset, kind, file_name, file_text, verdict
), sizes AS (
    SELECT file_id, count(reason) AS n_bad, count(*) - count(reason) AS n_good FROM parsed_lines GROUP BY ALL
)
SELECT dataset, kind, sum(n_sent)::BIGINT AS n_files, count(*) AS n_deliveries,
       count(*) FILTER (verdict = 'rejected') AS n_rejected,
       coalesce(sum(n_bad), 0)::BIGINT AS n_bad_lines, coalesce(sum(n_good), 0)::BIGINT AS n_rows
FROM deliveries LEFT JOIN sizes USING (file_id)
GROUP BY ALL
