"""Small test corpora and reference implementations of logic shared by several operators."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.operators.bounded import create_small_df
from screenforge.plain_sql import build_plain_sql

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted label weight ballot fingerprint component_id group keep_id kept count length text_hash "
    "spans hits found key digest shard original payload size token_ids tree row one_stays _salt a.b"
).split()


def random_text(seed: int, n_words: int, vocabulary_size: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary_size)}" for _ in range(n_words))


LONG_TEXT = random_text(0, 220_000)
EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "One"),
    (904, "Ünïcode İ K 😀 日本語\x00 a b c\x1cd"),
    (905, "a row that is given twice over"),
    (905, "a row that is given twice over"),
    (906, "one id on two texts: the first"),
    (906, "and here is the other, unlike it"),
    (None, "a row without any id at all"),
    (None, None),
    (-5, LONG_TEXT),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    df = create_small_df(spark, rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df.repartition(3))


def run_corpus_sql(query_name: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return connection.sql(build_plain_sql(query_name)).to_arrow_table()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic order, even with nulls or mixed types."""
    return sorted(map(tuple, rows), key=repr)


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
