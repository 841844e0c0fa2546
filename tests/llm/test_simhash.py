import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents,
    generate_text,
    stored_rows,
    table,
    with_conflicting_columns,
)
from wickline.llm import bloom, golay, hamming_join, queries, simhash


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_close_pairs(fingerprints, max_distance=4):
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_within_hamming_distance_four_share_a_bucket_key():
    bit_combinations = (
        bits
        for count in range(1, 5)
        for bits in itertools.combinations(range(64), count)
    )
    error_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)
    for batch in np.array_split(error_masks, 100):
        left = np.random.default_rng(len(batch)).integers(-(2**63), 2**63, len(batch))
        shared_keys = golay.canonical_bucket_key(left, left ^ batch)
        for fingerprints in (left, left ^ batch):
            keys, owners = golay.bucket_keys(fingerprints)
            row_indices = np.cumsum(np.append(0, owners[1:] != owners[:-1]))
            assert np.count_nonzero(keys == shared_keys[row_indices]) == len(batch)


def test_random_fingerprints_have_low_bucket_collision_rate():
    keys, _ = golay.bucket_keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    )
    bucket_sizes = np.unique(keys, return_counts=True)[1]
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / 20_000**2 < 4e-6


@pytest.mark.parametrize(("distance", "slice_rows"), [(4, 1024), (4, 16), (2, 16)])
def test_connected_components_match_brute_force_with_dense_cluster(
    spark, monkeypatch, distance, slice_rows
):
    monkeypatch.setattr(hamming_join, "_VERIFIED_AT_ONCE", 1000)
    rng = random.Random(2)
    cluster = {
        -77 ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 5)))
        for _ in range(300)
    }
    fingerprints = {
        value: value for value in cluster | {rng.getrandbits(63) for _ in range(100)}
    }
    edges = hamming_join.find_similarity_edges(
        table(spark, "fingerprint long", zip(fingerprints)), distance, slice_rows
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_close_pairs(fingerprints, distance)
    )


def test_sample_near_duplicate_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in stored_rows(sample_dir, "documents")
    }
    component_ids = reference_components(
        fingerprints, reference_close_pairs(fingerprints)
    )
    actual = queries.near_copy_groups(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \x0b",
        "One",
        "A b É\x1cd",
        "a b c d e",
        "x y " * 9,
        generate_text(3, 70_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference_on_edge_cases(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        (9, long_text),
        (7, long_text + " tail"),
        (7, long_text + " tail"),
        (None, long_text.upper()),
        (3, None),
        (4, " "),
        (5, "a b"),
    ]
    rows += [(5, "something else entirely"), (None, "no id at all")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    groups = Counter(
        (row.doc_id, row.component_id)
        for row in simhash.group_near_duplicates(docs).collect()
    )
    assert groups == {
        (9, 7): 1,
        (7, 7): 2,
        (None, 7): 1,
        (3, 3): 1,
        (4, 3): 1,
        (5, 5): 2,
        (None, None): 1,
    }
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], rows[4], *rows[6:]]
    )


def test_deduplication_shuffles_only_candidate_duplicates(spark, settings, monkeypatch):
    split_dfs = []
    original_split = bloom.DuplicateBloomFilter.split

    def spy_split(bloom_filter, df):
        split_dfs.extend(original_split(bloom_filter, df))
        return split_dfs

    monkeypatch.setattr(bloom.DuplicateBloomFilter, "split", spy_split)
    originals = [(n, generate_text(n, 60)) for n in range(2000)]
    duplicates = [(5000 + n, text.upper()) for n, text in originals[:100]] + originals[
        -1:
    ] * 1000
    docs = make_documents(spark, originals + duplicates).withColumn(
        "tags", F.create_map("lang", "source")
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            sorted(row[:2] for row in simhash.drop_near_duplicates(docs).collect())
            == originals
        )
    unique_df, candidates_df = split_dfs
    assert len(duplicates) < candidates_df.count() < len(duplicates) + 20
    assert (
        "hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(make_documents(spark, [])).isEmpty()


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="distances from 0 to 4"):
        hamming_join.find_similarity_edges(table(spark, "fingerprint long", []), 5)
