-- uses: response_rows
SELECT * EXCLUDE (sample_id, n_rows, first_received_at, last_received_at) FROM response_rows
