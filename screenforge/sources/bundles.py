"""Load publishers' full releases: one directory per dataset, with a file or a directory of files per table.

A table is ``<root>/<dataset>/<table>.<format>``, or a ``<table>`` directory that may mix Parquet, CSV and
TSV files of any size. Each file is validated against its own header and aligned by column name before the
union, which would otherwise hide a missing or misplaced column. Text files use the same parser as downloads.

To scale to very many files, the file index is materialized as a table, and executors list the files and
read the small text files. Spark's readers handle the rest, and every file on storage that only they support.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.functions.delimited import parse_double, parse_integer
from screenforge.operators.bounded import collect_bounded, create_small_df
from screenforge.operators.joins import lookup_join, union_all
from screenforge.operators.numbering import MAX_RUNS, number_lines, number_rows
from screenforge.schemas import (
    COLUMN_TYPES,
    DOWNLOAD_KINDS,
    REQUIRED_COLUMNS,
    SPLIT_ONLY_COLUMNS,
    TABLE_COLUMNS,
    get_table_schema,
)
from screenforge.session import run_concurrently
from screenforge.sources.catalog import Catalog
from screenforge.sources.downloads import (
    NULL_VALUES,
    parse_lines,
    validate_file_headers,
)
from screenforge.sources.screens import Screens
from screenforge.sources.small_files import can_reach, list_files, with_file_text
from screenforge.storage.files import FileSystem, escape_glob
from screenforge.storage.scratch import materialize

log = logging.getLogger(__name__)

BUNDLE_TABLES = ("genes", *DOWNLOAD_KINDS)
SMALL_PIECE_BYTES = 2**20

# src_pos is optional: it defaults to the gene's position in the source files.
_REQUIRED_FILE_COLUMNS = {
    table: [name for name in REQUIRED_COLUMNS[table] if name != "src_pos"]
    for table in BUNDLE_TABLES
}
_EXTENSION_PATTERN = r"\.(parquet|csv|tsv)(?:\.gz|\.bz2)?"
_TABLE_ENTRY_PATTERN = re.compile(
    rf"({'|'.join(BUNDLE_TABLES)})(?:{_EXTENSION_PATTERN})?"
)
# Spark formats the scheme prefix of file URIs inconsistently.
_URI_SCHEME_PATTERN = "^[^/]*/+"


class SourceFile(NamedTuple):
    """A file that Spark reads via the path ``entry``. ``file_name`` is relative to the dataset directory."""

    file_id: int
    dataset: str
    kind: str
    file_name: str
    file_format: str
    entry: str
    path: str


class FileIssue(NamedTuple):
    """A source file whose validation verdict is ``rejected``, ``unreadable`` or ``no_splits``."""

    dataset: str
    file_name: str
    verdict: str
    missing_columns: tuple[str, ...] = ()


class Bundles(NamedTuple):
    """The loaded tables, with reports of file issues and rejected lines."""

    screens: Screens
    flawed_pieces: DataFrame
    bad_lines: DataFrame

    @property
    def flaws(self) -> list[FileIssue]:
        """The rows of ``flawed_pieces`` collected into a list, in file order."""
        return [
            FileIssue(*fields, tuple(missing))
            for *fields, missing in self.flawed_pieces.collect()
        ]

    @property
    def unsplit(self) -> set[str]:
        """The datasets with an experiments file that lacks a time or study column."""
        datasets = (
            self.flawed_pieces.filter("verdict = 'no_splits'")
            .select("dataset")
            .distinct()
        )
        return {dataset for (dataset,) in datasets.collect()}


class _LoadResult(NamedTuple):
    """Parsed ``lines`` for the given ``kinds``, each with its ``file_id``, ``line_no`` and a ``reason`` if invalid.

    ``flaws`` holds the ``file_id``, ``verdict`` and ``missing_columns`` of each file with an issue.
    """

    kinds: Sequence[str]
    lines: DataFrame | None
    flaws: DataFrame | None


def load_bundles(
    spark: SparkSession,
    root: str,
    datasets: Sequence[str] | None = None,
    renames: Mapping[str, str] | None = None,
) -> Bundles:
    """Load ``datasets`` in the given order of precedence, defaulting to all directories sorted by name.

    ``renames`` maps source column names to canonical names. A table's files are unioned. Unreadable
    files, files missing a required column and unparseable lines are reported and skipped.
    """
    fs, renames = FileSystem(spark, root), dict(renames or {})
    if datasets is None:
        visible_names = [
            name for name in fs.names_in(root) if not name.startswith(("_", "."))
        ]
        datasets = [name for name in visible_names if fs.is_folder(f"{root}/{name}")]
    index = _build_file_index(spark, root, datasets)
    file_groups = index.select("dataset", "kind", "is_small").distinct().collect()
    scan_index = index.filter("NOT is_small")
    full_paths_df = scan_index.withColumns(
        {name: F.concat(F.lit(f"{root}/"), name) for name in ("entry", "path")}
    )
    file_records = collect_bounded(
        full_paths_df.select(*SourceFile._fields), MAX_RUNS, "pieces to scan"
    ).sort_by("file_id")
    source_files = [SourceFile(**record) for record in file_records.to_pylist()]

    parquet_files = [file for file in source_files if file.file_format == "parquet"]
    files_by_schema = defaultdict(list)
    for file, schema in zip(
        parquet_files,
        run_concurrently(
            spark, [partial(_try_read_schema, fs, f) for f in parquet_files]
        ),
    ):
        files_by_schema[file.dataset, file.kind, schema or file.path].append(file)
    loaders = [
        partial(_load_parquet, group, scan_index, renames)
        for group in files_by_schema.values()
    ]
    if text_files := [file for file in source_files if file.file_format != "parquet"]:
        loaders.insert(0, partial(_load_text, text_files, scan_index, renames))
    if small_file_kinds := sorted({row.kind for row in file_groups if row.is_small}):
        loaders.insert(
            0,
            partial(
                _load_small_text,
                small_file_kinds,
                index.filter("is_small"),
                fs.uri_of(root),
                renames,
            ),
        )
    results = run_concurrently(spark, loaders)

    issues_df = _build_file_issue_report(results, index)
    if issue_count := issues_df.count():
        log.warning(
            "%d of %d pieces are flawed; the first is %s",
            issue_count,
            index.count(),
            issues_df.first(),
        )
    tables = {
        kind: _build_table(results, kind)
        for kind in {kind for result in results for kind in result.kinds}
    }
    tables["datasets"] = create_small_df(
        spark,
        [(name, rank) for rank, name in enumerate(datasets)],
        get_table_schema("datasets"),
    )
    contributors = Catalog(tuple(datasets)).only(
        row.dataset for row in file_groups if row.kind == "experiments"
    )
    return Bundles(
        Screens.of(tables, contributors),
        issues_df,
        _build_bad_line_report(results, index),
    )


def _build_file_index(
    spark: SparkSession, root: str, datasets: Sequence[str]
) -> DataFrame:
    """Materialize one row per file with the ``SourceFile`` fields and ``is_small``. Paths are relative to ``root``."""
    fs = FileSystem(spark, root)
    root_uri = fs.uri_of(root)
    prefix = re.sub(_URI_SCHEME_PATTERN, "", f"{unquote(root_uri).rstrip('/')}/")
    table_entries = [
        (rank, dataset, match[1], match[2], f"{dataset}/{match[0]}")
        for rank, dataset in enumerate(datasets)
        for match in filter(
            None, map(_TABLE_ENTRY_PATTERN.fullmatch, fs.names_in(f"{root}/{dataset}"))
        )
    ]
    schema = "place int, dataset string, kind string, file_format string, entry string"
    if can_reach(root_uri):
        files_df = list_files(
            create_small_df(spark, table_entries, schema), root_uri
        ).withColumn("entry", F.col("path"))
    else:
        file_rows = (
            (
                *entry,
                re.sub(_URI_SCHEME_PATTERN, "", unquote(url)).removeprefix(prefix),
                None,
                None,
            )
            for entry in table_entries
            for url in spark.read.text(
                escape_glob(f"{root}/{entry[-1]}"), recursiveFileLookup=True
            ).inputFiles()
        )
        files_df = create_small_df(
            spark,
            file_rows,
            f"{schema}, path string, size bigint, modified_at timestamp",
        )
    format_sql = f"coalesce(file_format, nullif(regexp_extract(path, r'{_EXTENSION_PATTERN}$'), ''), 'csv')"
    return (
        number_rows(materialize(files_df, "listing"), ["place", "path"], "file_id")
        .rows.drop("place")
        .withColumn("file_format", F.expr(format_sql))
        .withColumn(
            "is_small",
            F.expr(
                f"file_format != 'parquet' AND nvl(size <= {SMALL_PIECE_BYTES}, false)"
            ),
        )
        .withColumn("file_name", F.expr("substring(path, length(dataset) + 2)"))
        .withColumn("address", F.concat(F.lit(prefix), "path"))
    )


def _normalize_url(url_col: str) -> Column:
    return F.url_decode(
        F.replace(
            F.regexp_replace(url_col, _URI_SCHEME_PATTERN, ""), F.lit("+"), F.lit("%2B")
        )
    ).alias("address")


def _load_small_text(
    kinds: list[str], index: DataFrame, root_uri: str, renames: dict[str, str]
) -> _LoadResult:
    files_df = index.selectExpr(
        "file_id",
        "dataset",
        "kind",
        "path",
        "'.' || file_format AS file_name",
        "modified_at AS received_at",
    )
    validated_df = validate_file_headers(
        with_file_text(files_df, root_uri), _REQUIRED_FILE_COLUMNS, renames
    )
    issues_df = materialize(_text_file_issues(validated_df), "flaws")
    return _LoadResult(
        kinds, materialize(parse_lines(validated_df, kinds), "parsed-lines"), issues_df
    )


def _load_text(
    pieces: list[SourceFile], index: DataFrame, renames: dict[str, str]
) -> _LoadResult:
    input_paths = sorted({escape_glob(file.entry) for file in pieces})
    raw_df = index.sparkSession.read.text(
        input_paths, lineSep="\n", recursiveFileLookup=True
    )
    raw_df = raw_df.filter("NOT endswith(_metadata.file_name, '.parquet')").selectExpr(
        "make_valid_utf8(value) AS line",
        "_metadata.file_modification_time AS received_at",
    )
    lines_df = number_lines(raw_df, "place", per_file=True).rows
    headers_df = (
        lines_df.filter("place = 0")
        .select("*", _normalize_url("_path"))
        .withColumnRenamed("line", "file_text")
    )
    files_df = index.filter("file_format != 'parquet'").withColumn(
        "file_name", F.expr("'.' || file_format")
    )
    validated_df = materialize(
        validate_file_headers(
            files_df.join(headers_df, "address", "left"),
            _REQUIRED_FILE_COLUMNS,
            renames,
        ),
        "pieces",
    )

    def join_lines(layouts_df: DataFrame) -> DataFrame:
        layouts_df = layouts_df.drop("file_text").join(
            validated_df.select("file_id", "_path"), "file_id"
        )
        return lookup_join(
            lines_df.selectExpr("_path", "line", "place + 1 AS line_no"),
            layouts_df,
            ["_path"],
        )

    kinds = sorted({file.kind for file in pieces})
    return _LoadResult(
        kinds,
        materialize(parse_lines(validated_df, kinds, join_lines), "parsed-lines"),
        _text_file_issues(validated_df),
    )


def _text_file_issues(validated_df: DataFrame) -> DataFrame:
    missing_columns_sql = "split(missing_columns, ',') AS missing_columns"
    return validated_df.filter("verdict != 'ok'").selectExpr(
        "file_id", "verdict", missing_columns_sql
    )


def _build_file_issues(
    spark: SparkSession,
    pieces: list[SourceFile],
    verdict: str,
    missing_columns: Sequence[str] = (),
) -> DataFrame:
    schema = "file_id bigint, verdict string, missing_columns array<string>"
    return create_small_df(
        spark, [(file.file_id, verdict, missing_columns) for file in pieces], schema
    )


def _try_read_schema(fs: FileSystem, piece: SourceFile) -> str | None:
    try:
        return fs.parquet_schema(piece.path)
    except (PySparkException, Py4JJavaError):
        return None


def _load_parquet(
    pieces: list[SourceFile], index: DataFrame, renames: dict[str, str]
) -> _LoadResult:
    """Load Parquet files that share a dataset, kind and schema. Rows are cast on read, not materialized."""
    spark = index.sparkSession
    dataset = pieces[0].dataset
    kind = pieces[0].kind
    try:
        df = spark.read.parquet(*(escape_glob(file.path) for file in pieces))
    except (PySparkException, Py4JJavaError):
        log.debug(
            "could not open %s of %s", pieces[0].file_name, dataset, exc_info=True
        )
        return _LoadResult([], None, _build_file_issues(spark, pieces, "unreadable"))

    lineage_columns = [
        _normalize_url("_metadata.file_path"),
        F.expr("_metadata.row_index + 1 AS line_no"),
    ]
    expected_columns = set(TABLE_COLUMNS[kind]) - {"dataset"}
    column_mapping = {
        renames.get(name, name): name
        for name in df.columns
        if renames.get(name, name) in expected_columns
    }
    df = df.select(
        *lineage_columns,
        *(df[f"`{source}`"].alias(target) for target, source in column_mapping.items()),
    )
    missing_columns = tuple(
        column
        for column in _REQUIRED_FILE_COLUMNS[kind]
        if column not in column_mapping
    )
    is_rejected = bool(set(missing_columns) - set(SPLIT_ONLY_COLUMNS))
    issues_df = (
        _build_file_issues(
            spark, pieces, "rejected" if is_rejected else "no_splits", missing_columns
        )
        if missing_columns
        else None
    )
    if is_rejected:
        return _LoadResult([], None, issues_df)

    typed_columns, has_bad_number = {}, F.lit(False)
    for column, source_type in df.select(*column_mapping).dtypes:
        typed_columns[column], is_missing = _cast_column(column, source_type)
        if source_type != COLUMN_TYPES[column] and COLUMN_TYPES[column] in (
            "bigint",
            "double",
        ):
            has_bad_number |= typed_columns[column].isNull() & ~is_missing
    reason = F.when(has_bad_number, "bad_number")
    if kind != "drugs":
        column, null_key_reason = (
            ("entrez_id", "no_gene") if kind == "genes" else ("sample_id", "no_sample")
        )
        reason = reason.when(typed_columns[column].isNull(), null_key_reason)
    metadata_columns = {
        "dataset": F.lit(dataset),
        "kind": F.lit(kind),
        "line_text": F.to_json(F.struct(*column_mapping)),
    }
    lines_df = df.withColumns(typed_columns | metadata_columns | {"reason": reason})
    if kind == "genes":
        lines_df = lines_df.join(index.select("address", "file_id"), "address")
    return _LoadResult([kind], lines_df, issues_df)


def _cast_column(column: str, source_type: str) -> tuple[Column, Column]:
    """Return the column cast to its canonical type (null if invalid) and a flag for missing source values."""
    value = F.col(column)
    target_type = COLUMN_TYPES[column]
    is_missing = value.isNull()
    if source_type == "string" and target_type != "string":
        is_missing |= value.isin(list(NULL_VALUES))
        value = {"bigint": parse_integer, "double": parse_double}.get(
            target_type, F.col
        )(column)
    elif source_type in ("float", "double") and target_type != "double":
        is_missing |= F.isnan(value)
        value = F.when(~is_missing, value)
    return value.try_cast(target_type), is_missing


def _build_table(results: list[_LoadResult], kind: str) -> DataFrame:
    df = union_all(
        [
            result.lines.filter(f"kind = '{kind}' AND reason IS NULL")
            for result in results
            if kind in result.kinds
        ]
    )
    null_columns = {
        name: F.lit(None).cast(COLUMN_TYPES[name])
        for name in TABLE_COLUMNS[kind]
        if name not in df.columns
    }
    df = df.withColumns(null_columns)
    if kind == "genes":
        df = df.withColumn(
            "src_pos", F.expr("nvl(src_pos, shiftleft(file_id, 32) + line_no)")
        )
    return df.select(*TABLE_COLUMNS[kind])


def _build_file_issue_report(results: list[_LoadResult], index: DataFrame) -> DataFrame:
    issue_dfs = [result.flaws for result in results if result.flaws is not None] or [
        _build_file_issues(index.sparkSession, [], "ok")
    ]
    return (
        union_all(issue_dfs)
        .join(index, "file_id")
        .orderBy("file_id")
        .select(*FileIssue._fields)
    )


def _build_bad_line_report(results: list[_LoadResult], index: DataFrame) -> DataFrame:
    dfs_by_join_key = defaultdict(list)
    for lines_df in (result.lines for result in results if result.kinds):
        join_key = "address" if "address" in lines_df.columns else "file_id"
        dfs_by_join_key[join_key].append(
            lines_df.filter("reason IS NOT NULL").select(
                join_key, "line_no", "reason", "line_text"
            )
        )
    schema = "dataset string, file_name string, line_no bigint, reason string, line_text string"
    reports = [create_small_df(index.sparkSession, [], schema)]
    reports += [
        union_all(dfs).join(index, join_key)
        for join_key, dfs in dfs_by_join_key.items()
    ]
    return union_all([report.select(reports[0].columns) for report in reports])
