-- uses: response_rows
SELECT * EXCLUDE (row_index, sample_id, first_received_at) FROM response_rows
