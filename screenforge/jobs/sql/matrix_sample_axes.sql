-- uses: matrix_samples, mutation_rows
SELECT matrix, sample_pos, sample_label,
       coalesce(owner, (SELECT arg_min(dataset, dataset_ord) FROM mutation_rows WHERE sample_id = s.sample_id))
           AS first_dataset
FROM matrix_samples s
