-- uses: parsed_lines
SELECT file_id, line_no, reason, line_text FROM parsed_lines WHERE reason IS NOT NULL
