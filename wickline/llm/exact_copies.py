"""Two-pass exact deduplication: a Bloom filter finds duplicate candidates, and only those are shuffled.

Texts are compared by SHA-256, with null treated as empty. The row with the largest id in each duplicate group is
kept, and null ids rank lowest. Groups are partially aggregated within each task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import bloom
from wickline.llm.texts import text_or_empty
from wickline.operators.joins import lookup_join
from wickline.scratch import materialize


def group_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    max_filter_words: int = bloom.MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for each input row, scanning the texts once.

    `kept` is true if the row has its group's retained id. Identical rows each count in `group_size` and get equal output.
    """
    hashed_df = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), *_text_hashes(text))
    )
    unique_df, candidates_df = bloom.build_duplicate_filter(
        hashed_df, max_filter_words
    ).split(hashed_df)
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons_df = unique_df.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    grouped_df = lookup_join(
        candidates_df, materialize(groups_df), "text_sha256", spread_by=["doc_id"]
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return singletons_df.unionByName(grouped_df).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    max_filter_words: int = bloom.MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return exactly one row per distinct text, even if entire rows are duplicated. All columns are preserved."""
    duplicate_filter = bloom.build_duplicate_filter(
        docs.select(*_text_hashes(text)), max_filter_words
    )
    hashed_df = docs.select(
        F.struct("*").alias("row"),
        F.struct(doc_id).alias("precedence"),
        *_text_hashes(text)
    )
    unique_df, candidates_df = duplicate_filter.split(hashed_df)
    deduplicated_df = candidates_df.groupBy("text_sha256").agg(
        F.max_by("row", "precedence").alias("row")
    )
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def _text_hashes(text: str) -> list[Column]:
    """Return a fast hash for the Bloom filter and a collision-resistant hash to use as the deduplication key."""
    return [
        F.xxhash64(text_or_empty(text)).alias("hash"),
        F.sha2(text_or_empty(text), 256).alias("text_sha256"),
    ]
