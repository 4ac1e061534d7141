import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from screenforge.llm.dedup.anchor_join import link_fingerprints
from screenforge.llm.dedup.covering_code import AnchorCode
from screenforge.llm.dedup.near import drop_near_duplicates, find_near_duplicates
from screenforge.llm.dedup.residents import BucketIndex
from screenforge.llm.queries import simhash_dedup
from screenforge.operators.bounded import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    random_text,
    min_non_null,
)


def reference_fingerprint(text):
    words = ascii_lower(text).encode().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def all_close_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_near_duplicates(docs):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = reference_components(fingerprints, all_close_pairs(fingerprints))
    return [
        (i, fp, min_non_null(j for j, other_fp in rows if other_fp in components[fp]))
        for i, fp in rows
    ]


def flip_bits(rng, fingerprint, n_bits, positions=range(64)):
    unsigned = fingerprint ^ sum(1 << bit for bit in rng.sample(positions, n_bits))
    return (unsigned + 2**63) % 2**64 - 2**63


def make_near_duplicate_chain():
    """Yield documents that each differ from the previous by one word, so the endpoints match only transitively."""
    words = random_text(1, 400).split()
    for doc_id in range(80):
        words[5 * doc_id] = "changed"
        yield 100 - doc_id, " ".join(words)


DOCS = [
    *make_near_duplicate_chain(),
    (1, "ONE"),
    (2, "two  Words"),
    (3, "two\nwords"),
    (4, random_text(2, 50)),
    *EDGE_CASE_DOCS,
]


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_probes_cover_the_primary_anchor_of_close_fingerprints(max_distance):
    rng = random.Random(0)
    code = AnchorCode(max_distance)
    for _ in range(500):
        fingerprint = rng.randrange(-(2**63), 2**63)
        pair = np.array(
            [
                fingerprint,
                flip_bits(
                    rng, fingerprint, max_distance, range(rng.choice([23, 46, 64]))
                ),
            ]
        )
        _, probed_anchors = code.in_reach(pair[:1])
        assert set(code.homes(pair)) <= set(probed_anchors)
        assert len(set(probed_anchors)) == len(probed_anchors)


def test_splitting_a_skewed_bucket_preserves_components_without_emitting_all_pairs(
    spark,
):
    rng = random.Random(1)
    clustered = {
        flip_bits(rng, 12345, rng.randrange(5), range(52, 64)) for _ in range(900)
    }
    uniform = [rng.randrange(-(2**63), 2**63) for _ in range(300)]
    fingerprints = {
        *clustered,
        *uniform,
        *(flip_bits(rng, fp, rng.randint(1, 5)) for fp in uniform),
    }
    fingerprints_df = create_small_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, 3, residents_per_task=100).collect()
    pairs = all_close_pairs(fingerprints)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 10


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_bucket_index_finds_all_close_pairs_in_a_large_bucket_with_few_comparisons(
    max_distance,
):
    rng = random.Random(2)

    def make_anchor_zero_fingerprint():
        high_bits = rng.randrange(-(2**17), 2**17) << 46
        return flip_bits(rng, flip_bits(rng, high_bits, 3, range(23)), 3, range(23, 46))

    indexed = np.array([make_anchor_zero_fingerprint() for _ in range(2000)])
    probes = np.array(
        [flip_bits(rng, fp, rng.randint(0, 6)) for fp in indexed.tolist()]
    )
    anchors = np.zeros(len(indexed), np.int64)
    index = BucketIndex(anchors, indexed, max_distance)

    distances = np.bitwise_count((probes[:, None] ^ indexed).view(np.uint64))
    rows, columns = np.nonzero((distances > 0) & (distances <= max_distance))
    assert set(zip(*np.hstack(list(index.close_pairs(anchors, probes))))) == set(
        zip(probes[rows], indexed[columns])
    )
    assert (
        sum(len(batch) for batch, _ in index.candidates(anchors, probes))
        < distances.size / 20
    )


def test_components_match_brute_force(spark):
    rows = find_near_duplicates(make_documents_df(spark, DOCS)).collect()
    actual = [
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in rows
    ]
    assert sort_rows(actual) == sort_rows(reference_near_duplicates(DOCS))
    assert {(900, 0, 900), (902, 0, 900), (None, 0, 900)} <= set(actual)


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    docs_df = make_documents_df(spark, DOCS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        doc
        for doc, (doc_id, _, canonical_id) in zip(DOCS, reference_near_duplicates(DOCS))
        if doc_id == canonical_id
    }
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_find_near_duplicates_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_simhash_dedup_matches_brute_force(spark, corpus_dir):
    docs = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (i, f"{fp:016x}", canonical_id)
        for i, fp, canonical_id in reference_near_duplicates(docs)
    ]
    assert sort_rows(simhash_dedup(spark, corpus_dir).collect()) == sort_rows(expected)
