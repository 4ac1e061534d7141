"""Queries that run each operator on a full input table and summarize the results in flat columns.

Digests make it cheap to compare the results of two runs or two implementations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.llm.decontamination.search import find_contamination
from screenforge.llm.dedup.exact import find_exact_duplicates, normalized_text
from screenforge.llm.dedup.near import find_near_duplicates
from screenforge.llm.html.extraction import extract_main_text, train_default_extractor
from screenforge.llm.licenses.catalog import CORE_NOTICES
from screenforge.llm.licenses.scan import scan_licenses
from screenforge.llm.secrets.scan import GENERIC_RULES, find_secrets
from screenforge.llm.tables import Folder, read_table
from screenforge.llm.tokens.bpe import encode_and_decode
from screenforge.llm.tokens.vocabulary import Vocabulary
from screenforge.llm.toxicity.classifier import Classifier, score_toxicity
from screenforge.llm.toxicity.training import train_toxicity
from screenforge.llm.warc.archive import read_warc
from screenforge.llm.warc.writer import write_warc
from screenforge.storage.work_folder import WorkFolder


def html_extraction(spark: SparkSession, folder: Folder) -> DataFrame:
    """Extract the main text of each page and add its character count."""
    texts = extract_main_text(
        read_table(spark, folder, "pages"), train_default_extractor(spark)
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def decontamination(spark: SparkSession, folder: Folder) -> DataFrame:
    """Measure each document's overlap with the benchmark and count the matching items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_scan(spark: SparkSession, folder: Folder) -> DataFrame:
    """Detect each document's license. The ``base`` columns and word positions cover only ``CORE_NOTICES``."""
    phrases = [notice.phrase for notice in CORE_NOTICES]
    licenses = scan_licenses(read_table(spark, folder, "documents"))
    return licenses.withColumn(
        "base", F.filter("matches", lambda match: match.phrase.isin(phrases))
    ).select(
        "doc_id",
        "n_words",
        _size(F.col("base")).alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "expression",
        "terms",
    )


def simhash_dedup(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    duplicates = find_near_duplicates(read_table(spark, folder, "documents"))
    return duplicates.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def warc_round_trip(
    spark: SparkSession,
    folder: Folder,
    work_dir: Folder | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write all pages to ``<work_dir>/warc``, then read back the record metadata."""
    path = WorkFolder.at(spark, work_dir, overwrite).claim("warc")
    write_warc(read_table(spark, folder, "pages"), path, overwrite=overwrite)
    records = read_warc(spark, path, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def bpe_round_trip(
    spark: SparkSession, folder: Folder, ranks_file: Folder | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    docs = read_table(spark, folder, "documents")
    return tokenize_with_digests(docs, Vocabulary.load(spark, ranks_file)).drop(
        "token_ids"
    )


def toxicity(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score each document's toxicity and flag whether its label was ``held_out`` from training."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), toxicity_classifier(spark, folder)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_scan(spark: SparkSession, folder: Folder) -> DataFrame:
    """Scan each document for secrets. The counts and ``base_sha256`` cover only ``GENERIC_RULES``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(_size(filter_spans(kind)).alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's exact-duplicate group and the digest of its normalized text."""
    digest = F.sha2(normalized_text(), 256).alias("text_sha256")
    return find_exact_duplicates(read_table(spark, folder, "documents"), also=[digest])


def toxicity_classifier(spark: SparkSession, folder: Folder) -> Classifier:
    """Train a classifier on the folder's documents, excluding the labels held out for evaluation."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, folder, "documents"), labels).classifier


def tokenize_with_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, digests of the ids and decoded bytes, and ``token_ids`` for each row."""
    tokenized = docs.select(
        "doc_id", encode_and_decode(F.col("text"), vocabulary).alias("coded")
    )
    n_tokens = _size(F.col("coded.token_ids")).alias("n_tokens")
    return tokenized.select(
        "doc_id",
        n_tokens,
        "coded.ids_sha256",
        "coded.decoded_sha256",
        "coded.token_ids",
    )


def _is_held_out() -> Column:
    """Return a predicate for a hash-based 20% holdout split. Null ids are never held out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)).eqNullSafe(0)


def _size(array: Column) -> Column:
    return F.size(array).cast("bigint")
