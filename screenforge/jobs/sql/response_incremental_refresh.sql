-- uses: response_rows
WITH changes AS (
    SELECT *, CASE WHEN first_received_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'added'
                   WHEN last_received_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'updated'
                   ELSE 'kept' END AS change_type
    FROM response_rows
)
SELECT row_number() OVER (ORDER BY change_type = 'added', changes.row_index) - 1 AS row_index,
       * EXCLUDE (row_index, sample_id, n_rows, first_received_at, last_received_at)
FROM changes
