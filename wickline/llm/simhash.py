"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Text is lowercased (A-Z only) and split on ASCII whitespace. Every shingle is hashed with XXH64, and a fingerprint
bit is set if it is set in more than half of the hashes. Texts shorter than the shingle size form a single shingle.
Null and blank texts have fingerprint zero and are matched like any other. Documents within Hamming distance
`max_distance` share an edge and are grouped transitively into connected components.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import bloom
from wickline.llm.hamming_join import find_similarity_edges
from wickline.llm.texts import text_or_empty, with_computed_columns
from wickline.operators.graph import connected_components
from wickline.operators.joins import lookup_join
from wickline.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_VOTE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def group_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every input row, including duplicates.

    `component_id` is the smallest id in the component, or null if all its ids are null. The text is scanned once.
    """
    fingerprints_df = _compute_fingerprints(docs, doc_id, text, shingle_words)
    distinct_df = _deduplicate_fingerprints(fingerprints_df)
    duplicates_df = _with_component_representatives(distinct_df, max_distance).filter(
        (F.col("copies") > 1) | (F.col("first") != F.col("leader"))
    )
    component_ids_df = materialize(
        duplicates_df.select(
            "fingerprint", F.col("leader.doc_id").alias("component_id")
        )
    )
    return lookup_join(fingerprints_df, component_ids_df, "fingerprint", "left").select(
        "identity.doc_id",
        "fingerprint",
        F.coalesce("component_id", "identity.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per connected component, choosing the smallest id and preserving all columns.

    Null ids sort last. Ties on id are broken by the smallest text hash.

    Rows to drop are inserted into a duplicate-detection Bloom filter a second time so that it flags them. Only the
    text of flagged rows is shuffled, and exact duplicate rows are first collapsed by map-side aggregation.
    """
    fingerprints_df = _compute_fingerprints(docs, doc_id, text, shingle_words)
    distinct_df = _with_component_representatives(
        _deduplicate_fingerprints(fingerprints_df), max_distance
    )
    representatives_df = materialize(
        distinct_df.filter(F.col("first") == F.col("leader")).select(
            F.col("leader").alias("identity")
        )
    )
    bloom_input_df = fingerprints_df.unionByName(
        fingerprints_df.join(representatives_df, "identity", "left_anti")
    )

    row_hash = F.xxhash64("identity")
    keyed_df = docs.select(
        F.struct("*").alias("row"), _row_key(doc_id, text)
    ).withColumn("hash", row_hash)
    unique_df, candidates_df = bloom.build_duplicate_filter(
        materialize(bloom_input_df.select(row_hash.alias("hash")))
    ).split(keyed_df)
    deduplicated_df = candidates_df.groupBy("identity").agg(
        F.any_value("row").alias("row")
    )
    return unique_df.select("row.*").union(
        deduplicated_df.join(representatives_df, "identity", "left_semi").select(
            "row.*"
        )
    )


def _row_key(doc_id: str, text: str) -> Column:
    """Build a composite key that distinguishes rows sharing an id and sorts the row to retain first."""
    id_col = F.col(doc_id)
    text_hash = F.xxhash64(text_or_empty(text))
    return F.struct(
        id_col.isNull().alias("no_id"), id_col.alias("doc_id"), text_hash.alias("hash")
    ).alias("identity")


def _compute_fingerprints(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                fingerprint(text_bytes, shingle_words)
                for text_bytes in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    keyed_df = docs.select(_row_key(doc_id, text), text_or_empty(text).alias("text"))
    return materialize(
        with_computed_columns(
            keyed_df, F.col("text"), fingerprint_batch, "fingerprint long"
        ).drop("text")
    )


def _deduplicate_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    """Aggregate to one row per fingerprint so that duplicates enter the similarity search only once."""
    return materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), F.count("*").alias("copies")
        )
    )


def _with_component_representatives(
    distinct_df: DataFrame, max_distance: int
) -> DataFrame:
    """Add `leader`, the smallest row key in each fingerprint's connected component."""
    components_df = connected_components(
        materialize(find_similarity_edges(distinct_df, max_distance))
    )
    components_df = components_df.withColumnRenamed("node", "fingerprint")
    representatives_df = (
        components_df.join(distinct_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    mapping_df = lookup_join(
        components_df, materialize(representatives_df), "component"
    ).drop("component")
    return distinct_df.join(mapping_df, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )
