"""Names and types that all jobs share."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from screenforge.errors import MissingColumnsError

# The dose-response metrics of the response table, in column order.
METRICS = (
    "fit_auc",
    "fit_ic50",
    "fit_r2",
    "fit_ec50se",
    "fit_einf",
    "fit_hs",
    "aac",
    "auc",
    "dss",
)

# What identifies an experiment within a dataset. Null is a key value like any other.
EXPERIMENT_KEY = ("sample_id", "drug_id", "time_h", "study")

SPLIT_PARTS = ("train", "test", "val")

OMICS_KINDS = ("transcriptomics", "copy_number")

# The tables that downloaded files can feed.
DOWNLOAD_KINDS = ("experiments", *OMICS_KINDS, "mutations", "drugs")

# The entrez_id of probes and variants that could not be mapped to a gene.
UNMAPPED_GENE = 0

COLUMN_TYPES = {
    "chem_name": "string",
    "dataset": "string",
    "dataset_ord": "int",
    "drug_id": "string",
    "entrez_id": "bigint",
    "file_id": "bigint",
    "file_name": "string",
    "file_text": "string",
    "gene_symbol": "string",
    "kind": "string",
    "measured_at": "timestamp",
    "metric": "string",
    "mutation": "string",
    "other_id": "string",
    "other_id_source": "string",
    "reading": "double",
    "received_at": "timestamp",
    "sample_id": "bigint",
    "smiles": "string",
    "src_pos": "bigint",
    "study": "string",
    "time_h": "bigint",
}

TABLE_COLUMNS = {
    "datasets": ("dataset", "dataset_ord"),
    "genes": (
        "entrez_id",
        "dataset",
        "src_pos",
        "gene_symbol",
        "other_id",
        "other_id_source",
    ),
    "experiments": (
        "sample_id",
        "dataset",
        "drug_id",
        "time_h",
        "study",
        "metric",
        "reading",
        "measured_at",
        "received_at",
    ),
    "transcriptomics": ("sample_id", "dataset", "entrez_id", "reading", "received_at"),
    "copy_number": ("sample_id", "dataset", "entrez_id", "reading", "received_at"),
    "mutations": ("sample_id", "dataset", "entrez_id", "mutation", "received_at"),
    "drugs": ("drug_id", "dataset", "chem_name", "smiles"),
    "download_files": (
        "file_id",
        "dataset",
        "kind",
        "file_name",
        "file_text",
        "received_at",
    ),
}

# The columns, besides ``dataset``, without which a table is of no use.
REQUIRED_COLUMNS = {
    "datasets": ("dataset_ord",),
    "genes": ("entrez_id", "src_pos", "gene_symbol", "other_id", "other_id_source"),
    "experiments": (*EXPERIMENT_KEY, "metric", "reading"),
    "transcriptomics": ("sample_id", "entrez_id", "reading"),
    "copy_number": ("sample_id", "entrez_id", "reading"),
    "mutations": ("sample_id", "entrez_id", "mutation"),
    "drugs": ("drug_id", "smiles"),
    "download_files": ("file_id", "kind", "file_name", "file_text", "received_at"),
}

# Experiments that lack only these still give response rows, but their dataset is not split.
SPLIT_ONLY_COLUMNS = ("time_h", "study")


def get_table_schema(table: str) -> str:
    """The DDL schema of an input table."""
    return ", ".join(
        f"{column} {COLUMN_TYPES[column]}" for column in TABLE_COLUMNS[table]
    )


def require_columns(rows: DataFrame, required: Iterable[str], table: str) -> DataFrame:
    """Return ``rows``, or raise an error that names every missing column. Starts no job."""
    present = set(rows.columns)
    missing = [column for column in dict.fromkeys(required) if column not in present]
    if missing:
        raise MissingColumnsError({table: missing})
    return rows
