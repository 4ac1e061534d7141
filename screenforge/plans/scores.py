"""Sensitivity scores: the mean auc per sample and drug. Lower means the drug is more effective."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.functions.values import is_finite
from screenforge.sources.screens import Screens


def auc_readings(experiments: DataFrame) -> DataFrame:
    """Return the experiment rows with a finite auc and a non-null drug id."""
    return experiments.filter("metric = 'auc' AND drug_id IS NOT NULL").filter(
        is_finite("reading")
    )


def dataset_scores(screens: Screens) -> DataFrame:
    """Compute a ``score`` per dataset, sample and drug, pooling time points, studies and replicates."""
    return _aggregate_scores(screens, ["dataset", "sample_id", "drug_id"])


def pooled_scores(screens: Screens) -> DataFrame:
    """Compute a ``score`` per sample and drug, pooling readings across datasets."""
    return _aggregate_scores(screens, ["sample_id", "drug_id"])


def _aggregate_scores(screens: Screens, group_keys: list[str]) -> DataFrame:
    readings = auc_readings(screens.listed("experiments"))
    return readings.groupBy(group_keys).agg(F.avg("reading").alias("score"))
