"""Validate and parse downloaded text files, using each file's own header.

A download is a row with ``file_id``, ``dataset``, ``kind``, ``file_name``, ``file_text`` and
``received_at``. Invalid input never raises: files get a ``verdict`` and rejected lines a ``reason``,
so one malformed file cannot block the others.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.functions.delimited import (
    has_broken_quotes,
    parse_double,
    parse_integer,
    split_fields,
    unquote,
)
from screenforge.schemas import (
    COLUMN_TYPES,
    DOWNLOAD_KINDS,
    REQUIRED_COLUMNS,
    SPLIT_ONLY_COLUMNS,
    TABLE_COLUMNS,
)
from screenforge.session import get_shuffle_partitions

NULL_VALUES = ("", "NA", "NaN")

# Files are parsed in chunks of this many lines, so a large file is distributed across tasks.
CHUNK_LINES = 1_000

FILE_REPORT_COLUMNS = ("file_id", "dataset", "kind", "missing_columns", "verdict")

_DOWNLOAD_COLUMNS = {kind: REQUIRED_COLUMNS[kind] for kind in DOWNLOAD_KINDS}
_LINEAGE_COLUMNS = ("file_id", "dataset", "kind", "received_at")
_NUMBER_PARSERS = {"bigint": parse_integer, "double": parse_double}
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def validate_file_headers(
    files_df: DataFrame,
    required_by_kind: Mapping[str, Sequence[str]] = _DOWNLOAD_COLUMNS,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add each file's ``header``, ``missing_columns`` and validation ``verdict``.

    The verdict is ``ok``, ``no_splits`` if only the time or study column is missing, or ``rejected``.
    ``renames`` maps header names to canonical column names.
    """
    first_line_sql = r"substring_index(coalesce(file_text, ''), '\n', 1)"
    required_cases_sql = " ".join(
        f"WHEN '{kind}' THEN {_sql_array(names)}"
        for kind, names in required_by_kind.items()
    )
    rename_map = F.create_map(
        *(F.lit(name) for pair in (renames or {}).items() for name in pair)
    )

    def normalize_column_name(field: Column) -> Column:
        return (
            F.coalesce(rename_map[unquote(field)], unquote(field))
            if renames
            else unquote(field)
        )

    headers_df = (
        files_df.selectExpr(
            "*",
            "endswith(file_name, '.tsv') AS tabbed",
            rf"regexp_replace({first_line_sql}, r'\A{_BYTE_ORDER_MARK}|\r\z', '') AS header_line",
        )
        .withColumn(
            "header",
            F.transform(
                _apply_with_delimiter(split_fields, "header_line"),
                normalize_column_name,
            ),
        )
        .withColumn(
            "missing",
            F.expr(f"array_except(CASE kind {required_cases_sql} END, header)"),
        )
    )
    return _select_with_pushdown_barrier(
        headers_df,
        files_df.columns,
        "tabbed",
        "header_line",
        "header",
        "concat_ws(',', missing) AS missing_columns",
        f"""CASE WHEN size(missing) = 0 THEN 'ok'
                 WHEN size(array_except(missing, {_sql_array(SPLIT_ONLY_COLUMNS)})) = 0 THEN 'no_splits'
                 ELSE 'rejected' END AS verdict""",
    )


def parse_lines(
    validated_df: DataFrame,
    kinds: Sequence[str] = DOWNLOAD_KINDS,
    read_lines: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Parse the accepted files of the given ``kinds`` into one row per data line.

    A valid line has typed fields and a null ``reason``. An invalid line has its ``line_text`` and the
    first matching reason: ``repeated_header``, ``field_count``, ``bad_number``, ``no_sample`` or,
    for a gene dictionary, ``no_gene``.

    For files too large to fit in one row, ``file_text`` holds only the header, and ``read_lines``
    expands each file into one row per ``line`` with its ``line_no``.
    """
    columns = list(
        dict.fromkeys(
            ["sample_id", *(name for kind in kinds for name in _file_columns(kind))]
        )
    )
    numeric_columns = [
        column for column in columns if COLUMN_TYPES[column] in _NUMBER_PARSERS
    ]

    def build_field_index_sql(column: str) -> str:
        """Build SQL for the column's header index, or -1 if it is absent or unused by the file's kind."""
        kinds_sql = _sql_array(kind for kind in kinds if column in _file_columns(kind))
        position_sql = f"int(array_position(header, '{column}'))"
        return (
            f"IF(array_contains({kinds_sql}, kind), {position_sql}, 0) - 1 AS {column}"
        )

    def extract_field(column: str) -> Column:
        return unquote(F.expr(f"get(fields, places.{column})"))

    def parse_number(column: str) -> Column:
        return _NUMBER_PARSERS[COLUMN_TYPES[column]](f"{column}_text")

    accepted_df = validated_df.filter(
        F.col("kind").isin(list(kinds)) & F.expr("verdict != 'rejected'")
    ).selectExpr(
        *_LINEAGE_COLUMNS,
        "file_text",
        "tabbed",
        "header_line",
        "size(header) AS width",
        f"struct({', '.join(map(build_field_index_sql, columns))}) AS places",
    )
    null_values_sql = ", ".join(f"'{value}'" for value in NULL_VALUES)
    bad_number_sql = " OR ".join(
        f"{column}_text NOT IN ({null_values_sql}) AND {column} IS NULL"
        for column in numeric_columns
    )
    missing_gene_sql = (
        "kind = 'genes' AND entrez_id IS NULL" if "genes" in kinds else "false"
    )
    reason_sql = f"""CASE WHEN line_text = header_line THEN 'repeated_header'
                      WHEN size(fields) != width OR broken_quotes THEN 'field_count'
                      WHEN {bad_number_sql} THEN 'bad_number'
                      WHEN places.sample_id >= 0 AND sample_id IS NULL THEN 'no_sample'
                      WHEN {missing_gene_sql} THEN 'no_gene' END"""
    value_columns = {
        name: F.expr(f"IF({name}_text IN ({null_values_sql}), NULL, {name}_text)")
        for name in columns
    }
    lines_df = (
        (read_lines or _explode_lines)(accepted_df)
        .withColumn(
            "line_text",
            F.expr(r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"),
        )
        .filter("line_no > 1 AND line_text != ''")
        .withColumn("fields", _apply_with_delimiter(split_fields, "line_text"))
        .withColumn(
            "broken_quotes", _apply_with_delimiter(has_broken_quotes, "line_text")
        )
        .withColumns({f"{column}_text": extract_field(column) for column in columns})
        .withColumns(
            value_columns | {column: parse_number(column) for column in numeric_columns}
        )
        .withColumn("reason", F.expr(reason_sql))
    )
    return _select_with_pushdown_barrier(
        lines_df,
        [*_LINEAGE_COLUMNS, "line_no"],
        "reason",
        "nvl2(reason, line_text, NULL) AS line_text",
        *columns,
    )


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reasons."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line_text"
    )


def rows_with_lineage(parsed_df: DataFrame, kind: str) -> DataFrame:
    """Return the valid rows of one kind with their source file ID and line number."""
    return _filter_valid_lines(parsed_df, kind).select(
        "file_id", "line_no", "dataset", *_file_columns(kind)
    )


def table_rows(parsed_df: DataFrame, kind: str) -> DataFrame:
    """Return the valid rows of one kind, conformed to that table's schema."""
    valid_df = _filter_valid_lines(parsed_df, kind).withColumn(
        "measured_at", F.lit(None).cast("timestamp")
    )
    return valid_df.select(*TABLE_COLUMNS[kind])


def read_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files at ``<folder>/<dataset>/<kind>/<file name>`` as downloads.

    ``file_id`` is a hash of the relative path, and ``received_at`` is the file's modification time.
    """
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "xxhash64(substring_index(path, '/', -3)) AS file_id",
        "split_part(path, '/', -3) AS dataset",
        "split_part(path, '/', -2) AS kind",
        "split_part(path, '/', -1) AS file_name",
        "make_valid_utf8(string(content)) AS file_text",
        "modificationTime AS received_at",
    )


def _explode_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per line."""
    passthrough_columns = [
        column for column in files_df.columns if column != "file_text"
    ]
    chunks_df = (
        files_df.selectExpr(*passthrough_columns, r"split(file_text, '\n') AS lines")
        .selectExpr(
            *passthrough_columns,
            f"""posexplode(transform(sequence(1, size(lines), {CHUNK_LINES}),
                                     start -> slice(lines, start, {CHUNK_LINES})))
                AS (chunk_no, chunk)""",
        )
        .repartition(
            get_shuffle_partitions(files_df.sparkSession), "file_id", "chunk_no"
        )
    )
    lines_df = chunks_df.selectExpr(
        *passthrough_columns, "chunk_no", "posexplode_outer(chunk) AS (place, line)"
    )
    return lines_df.selectExpr(
        *passthrough_columns, f"chunk_no * {CHUNK_LINES} + place + 1 AS line_no", "line"
    )


def _select_with_pushdown_barrier(
    df: DataFrame, passthrough_columns: Sequence[str], *expensive_exprs: str
) -> DataFrame:
    """Select through a generator so Spark does not inline expensive parsing into every downstream filter."""
    packed_df = df.selectExpr(
        *passthrough_columns, f"struct({', '.join(expensive_exprs)}) AS costly"
    )
    return packed_df.selectExpr(*passthrough_columns, "inline(array(costly))")


def _apply_with_delimiter(
    func: Callable[[Column, str], Column], line_col: str
) -> Column:
    text = F.col(line_col)
    return F.when(F.col("tabbed"), func(text, "\t")).otherwise(func(text, ","))


def _filter_valid_lines(parsed_df: DataFrame, kind: str) -> DataFrame:
    return parsed_df.filter(f"kind = '{kind}' AND reason IS NULL")


def _file_columns(kind: str) -> list[str]:
    """Return the table columns that source files can supply."""
    return [
        column
        for column in TABLE_COLUMNS[kind]
        if column not in (*_LINEAGE_COLUMNS, "measured_at")
    ]


def _sql_array(names: Iterable[str]) -> str:
    return "array(" + ", ".join(f"'{name}'" for name in names) + ")"
