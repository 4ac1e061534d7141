"""Check approximate queries against exact pandas and NumPy results, within error bounds."""

import numpy as np
import pandas as pd
import pytest

from screenforge.analysis import sample_space
from screenforge.audits.inventory import (
    approx_dataset_cardinalities,
    approx_reading_quantiles,
)
from screenforge.schemas import METRICS, OMICS_KINDS
from tests.support import load_centred_expression, to_pandas_df, parametrize_queries


def read_table_with_datasets(data_dir: str, table_name: str) -> pd.DataFrame:
    datasets = pd.read_parquet(f"{data_dir}/datasets.parquet")
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet").merge(datasets)


@parametrize_queries(approx_dataset_cardinalities)
def test_cardinalities_are_within_five_percent(result, data_dir):
    experiments = read_table_with_datasets(data_dir, "experiments")
    estimates = {dataset: counts for dataset, *counts in result.to_pandas().values}
    assert set(estimates) == {None, *experiments.dataset}
    for dataset, group_df in [(None, experiments), *experiments.groupby("dataset")]:
        exact = [
            group_df.groupby(key).ngroups
            for key in ("sample_id", "drug_id", ["sample_id", "drug_id"])
        ]
        assert estimates[dataset][0] == len(group_df)
        assert estimates[dataset][1:] == pytest.approx(exact, rel=0.05, abs=2)


@parametrize_queries(approx_reading_quantiles)
def test_quantile_ranks_are_within_one_percentage_point(result, data_dir):
    experiments = read_table_with_datasets(data_dir, "experiments").rename(
        columns={"metric": "measure"}
    )
    omics = [
        read_table_with_datasets(data_dir, kind).assign(measure=kind)
        for kind in OMICS_KINDS
    ]
    df = pd.concat([experiments[experiments.measure.isin(METRICS)], *omics])
    groups = df[np.isfinite(df.reading)].groupby(["dataset", "measure"]).reading
    estimates = result.to_pandas().values
    assert len(estimates) == 7 * groups.ngroups
    for dataset, measure, percent, n_readings, estimate in estimates:
        readings = groups.get_group((dataset, measure))
        assert n_readings == len(readings)
        assert (readings < estimate).sum() <= np.ceil(n_readings * (percent + 1) / 100)
        assert (readings <= estimate).sum() >= np.floor(
            n_readings * (percent - 1) / 100
        )


@parametrize_queries(sample_space.expression_principal_components)
def test_principal_components_match_numpy_svd(result, data_dir):
    vectors = load_centred_expression(data_dir)
    u, s, _ = np.linalg.svd(vectors, full_matrices=False)
    result = result.to_pandas()
    assert set(result.component) == {1, 2, 3}
    for component, component_df in result.sort_values("sample_id").groupby("component"):
        scores = u[:, component - 1] * s[component - 1]
        assert list(component_df.sample_id) == list(vectors.index)
        assert component_df.score.to_numpy() * np.sign(
            component_df.score @ scores
        ) == pytest.approx(scores, abs=1e-6)
        assert component_df.variance.to_numpy() == pytest.approx(scores.var(ddof=1))
        assert component_df.variance_share.to_numpy() == pytest.approx(
            scores @ scores / (s @ s)
        )


@parametrize_queries(sample_space.expression_subtypes)
def test_subtype_clustering_converges_and_is_reproducible(spark, result, data_dir):
    vectors = load_centred_expression(data_dir)
    rerun = to_pandas_df(sample_space.expression_subtypes(spark, data_dir))
    result, rerun = (
        df.set_index("sample_id").loc[vectors.index]
        for df in (result.to_pandas(), rerun)
    )
    centroids = vectors.groupby(result.subtype).mean()
    distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert result.squared_distance.to_numpy() == pytest.approx(
        distances[range(len(vectors)), result.subtype]
    )
    assert (distances.argmin(axis=1) == result.subtype).mean() >= 0.98
    assert result.squared_distance.sum() <= 0.65 * (vectors.to_numpy() ** 2).sum()
    assert result.subtype.equals(rerun.subtype)


@parametrize_queries(sample_space.approx_similar_samples)
def test_nearest_neighbor_recall_is_at_least_ninety_percent(result, data_dir):
    vectors = load_centred_expression(data_dir)
    points = vectors.to_numpy()
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        [np.inf] * len(points)
    )
    neighbors = result.to_pandas().sort_values(
        ["sample_id", "distance", "other_sample_id"]
    )
    sample_idx, neighbor_idx = (
        vectors.index.get_indexer(neighbors[col])
        for col in ("sample_id", "other_sample_id")
    )
    assert list(neighbors.neighbor_rank) == [1, 2, 3, 4, 5] * len(points)
    assert neighbors.distance.to_numpy() == pytest.approx(
        distances[sample_idx, neighbor_idx]
    )
    assert (
        neighbors.distance <= np.sort(distances)[sample_idx, 4] + 1e-9
    ).mean() >= 0.9
