"""Check that every deterministic query matches its plain SQL reference implementation."""

import pytest

from screenforge.analysis import alterations, biomarkers, drug_response, gene_expression
from screenforge.audits import coverage, drug_identity, inventory, overlap
from screenforge.jobs import features, intake
from screenforge.streaming import experiments, file_intake, omics
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_plain_sql,
    parametrize_queries,
    write_tables,
)

QUERIES = [
    features.gene_reference,
    features.matrix_gene_axes,
    features.matrix_sample_axes,
    features.expression_matrix,
    features.copy_number_matrix,
    features.copy_number_call_matrix,
    features.mutation_count_matrix,
    features.read_matrix_file,
    features.drug_smiles_table,
    features.dataset_omics_cells,
    features.merged_omics_cells,
    features.merged_mutations,
    features.gene_mutation_counts,
    features.multi_omics_table,
    features.model_input_index,
    intake.load_datasets,
    intake.screen_dataset_files,
    intake.quarantine_bad_lines,
    intake.load_experiment_files,
    intake.load_drug_files,
    inventory.dataset_catalog,
    inventory.metric_profile,
    inventory.replicate_variability,
    overlap.cross_study_overlap,
    overlap.cross_study_response_agreement,
    overlap.mutation_report_agreement,
    overlap.omics_precedence_conflicts,
    overlap.dataset_withdrawal_impact,
    coverage.feature_coverage,
    coverage.matrix_fill_rates,
    coverage.gene_annotation_audit,
    coverage.expression_batch_effects,
    drug_identity.drug_structure_audit,
    drug_identity.drug_identity_groups,
    drug_response.drug_sensitivity_summary,
    drug_response.selective_drugs_per_sample,
    drug_response.exposure_time_effect,
    drug_response.metric_correlations,
    drug_response.drug_profile_similarity,
    biomarkers.expression_response_biomarkers,
    biomarkers.mutation_response_association,
    alterations.gene_alteration_frequencies,
    alterations.sample_alteration_burden,
    alterations.mutation_cooccurrence,
    alterations.approx_mutation_hotspots,
    gene_expression.gene_expression_variability,
    gene_expression.copy_number_expression_correlation,
    gene_expression.gene_coexpression,
    experiments.stream_response_table,
    experiments.stream_weekly_screening,
    experiments.stream_trainable_pairs,
    omics.stream_expression_merge,
    omics.stream_mutation_counts,
    file_intake.stream_file_intake,
]


@parametrize_queries(*QUERIES)
def test_query_matches_plain_sql(query, data_dir, result):
    expected = run_plain_sql(query.__name__, data_dir)
    assert len(expected) > 0
    assert_same_rows(result, expected)


@pytest.fixture(scope="session")
def outlier_dir(tmp_path_factory) -> str:
    tables = generate_edge_case_tables()
    tables["experiments"].append((100, "a", "d", 24, "s", "auc", 1e12))
    return write_tables(tmp_path_factory.mktemp("outlier"), **tables)


@parametrize_queries(
    biomarkers.mutation_response_association,
    biomarkers.expression_response_biomarkers,
    drug_response.drug_profile_similarity,
    on=["outlier_dir"],
)
def test_extreme_outlier_does_not_cause_precision_loss(query, data_dir, result):
    assert_same_rows(result, run_plain_sql(query.__name__, data_dir))


def test_mutation_association_handles_hot_drug_outlier_with_sparse_mutations(
    spark, tmp_path
):
    aucs = {
        "varied": lambda sample: 0.3 + sample % 7 / 100,
        "steady": lambda sample: 0.7,
    }
    data_dir = write_tables(
        tmp_path,
        datasets=[("a", 0)],
        experiments=[
            (s, "a", d, 24, "s", "auc", auc(s) if s else 1e9)
            for s in range(2000)
            for d, auc in aucs.items()
        ],
        mutations=[
            (s, "a", gene, "m")
            for gene in range(1, 201)
            for s in {0, *range(10 * gene - 10, 10 * gene)}
        ],
    )
    result = biomarkers.mutation_response_association(spark, data_dir).toArrow()
    assert len(result) == 400
    assert_same_rows(result, run_plain_sql("mutation_response_association", data_dir))
