"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages
except the last only filter rows and preserve the schema, so extra columns pass through regardless of
their names. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from screenforge.llm.decontamination.search import drop_contaminated
from screenforge.llm.dedup.exact import drop_exact_duplicates
from screenforge.llm.dedup.near import drop_near_duplicates
from screenforge.llm.queries import tokenize_with_digests, toxicity_classifier
from screenforge.llm.tables import read_table
from screenforge.llm.tokens.vocabulary import Vocabulary
from screenforge.llm.toxicity.classifier import drop_toxic
from screenforge.storage.files import FileSystem
from screenforge.storage.scratch import IterationScope, materialize, scratch_step
from screenforge.storage.work_folder import WorkFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents and labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_classifier(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest ID (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and of the decoded bytes."""
    return tokenize_with_digests(docs, Vocabulary.load(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in shared storage.

    A stage's tables are deleted once the next stage finishes, so at most two versions of the corpus are stored.
    """
    docs = read_table(spark, sf_dir, "documents")
    scope = IterationScope(spark)
    for name, stage in STAGES:
        with scope.step():
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output to ``<work_dir>/<stage name>``.

    A checkpoint becomes visible only once complete, and checkpointed stages are skipped, so an interrupted
    run can be resumed by rerunning it. Different input tables therefore need a different ``work_dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    work_folder = WorkFolder.at(spark, work_dir)
    for name, stage in STAGES:
        if not FileSystem(spark, work_folder.root).exists(work_folder.path(name)):
            with scratch_step(spark):
                work_folder.save(stage(spark, docs, sf_dir), name)
        docs = spark.read.parquet(work_folder.path(name))
    return docs
