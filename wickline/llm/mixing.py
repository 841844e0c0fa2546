"""Mix data sources according to target weights, with exact word budgets.

Each document gets a pseudorandom hash key. A source's documents are range-partitioned and sorted by that key, and
prefix sums of their sizes locate the budget cutoff. Budgets larger than the source are filled with full epochs first.

Size is the number of words, delimited by ASCII whitespace. Null or blank texts have size 0 and are never sampled.
Null sources and null ids are treated as ordinary values. Duplicate rows count as separate documents.
The result is deterministic for a given input and seed, regardless of partitioning.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.sampling import hash_to_unit_interval
from wickline.llm.texts import text_or_empty
from wickline.operators.joins import lookup_join
from wickline.operators.ranking import with_row_number
from wickline.scratch import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_RANGES_PER_PARTITION = 8

WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating `scale` times the corpus size by weight, capped at `max_epochs` per source.

    `weights` adds a `weight` column to (source, source_size) rows. Any shortfall from a capped source is
    redistributed to the others by weight. If all sources are exhausted, the mix is smaller than requested.
    """

    weights: WeightFunction
    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if self.scale < 0 or self.max_epochs <= 0:
            raise ValueError(
                "scale must not be negative, and max_epochs must be positive"
            )


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn(
            "weight", F.coalesce(*weight_exprs, F.lit(float(default_weight)))
        )

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_row_number(
            sources_df.withColumn("everything", F.lit(0)),
            ["everything"],
            [F.asc_nulls_last("source")],
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked_df.select(
            *sources_df.columns,
            F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return the sampling plan, with one row per document: (doc_id, size, source_size, target, taken, source).

    `target` is the source's word budget. `taken` is the number of words sampled from the document across all epochs,
    and sums per source to the rounded target. The text is scanned once and never shuffled.
    """
    plan_df = _with_budgets_and_offsets(
        docs.select(*_document_metrics(config, doc_id, text, source)), config
    )
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        _sampled_word_count().alias("taken"),
        "origin.source",
    )


def mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Build the mix planned by `plan_mix` as (document, epoch, is_cut), where `document` is the input row as a struct.

    A document appears once per epoch in which it is sampled. Each source's last document is truncated to fit the
    word budget. Only the per-source cutoffs are joined back to the documents, to avoid shuffling the corpus.
    """
    metric_cols = _document_metrics(config, doc_id, text, source)
    cutoff_candidate = F.when(
        F.col("before") <= F.col("rest"),
        F.struct("key", (F.col("rest") - F.col("before")).alias("left")),
    )
    cutoffs_df = (
        _with_budgets_and_offsets(docs.select(*metric_cols), config)
        .groupBy("origin", "epochs")
        .agg(F.max(cutoff_candidate).alias("stop"))
    )
    df = docs.select(F.struct("*").alias("document"), *metric_cols)
    df = lookup_join(df, materialize(cutoffs_df), "origin", spread_by=["key"])

    num_copies = F.col("epochs") + (F.col("key") < F.col("stop.key")).cast("long")
    has_words = F.col("document")[text].cast("string").rlike(f"[^{_WHITESPACE_CHARS}]")
    full_copies_df = df.filter(has_words & (num_copies > 0)).select(
        "document",
        F.explode(F.sequence(F.lit(0), num_copies - 1)).alias("epoch"),
        F.lit(False).alias("is_cut"),
    )

    remaining_words = F.col("stop.left") - _exclusive_cumulative_sum(
        "size", Window.partitionBy("origin").orderBy("doc_id", "size")
    )
    boundary_df = df.filter(has_words & (F.col("key") == F.col("stop.key"))).withColumn(
        "words", remaining_words
    )
    is_truncated = F.col("words") < F.col("size")
    original_text = F.col("document")[text]
    output_text = F.when(
        is_truncated, _truncate_to_words(original_text, F.col("words"))
    ).otherwise(original_text)
    return full_copies_df.union(
        boundary_df.filter("words > 0").select(
            F.col("document").withField(text, output_text), "epochs", is_truncated
        )
    )


def _document_metrics(
    config: MixConfig, doc_id: str, text: str, source: str
) -> list[Column]:
    """Return the per-document planning columns. `origin` wraps the source in a struct to make a null-safe join key."""
    return [
        F.col(doc_id).alias("doc_id"),
        F.struct(F.col(source).cast("string").alias("source")).alias("origin"),
        F.regexp_count(text_or_empty(text), F.lit(f"[^{_WHITESPACE_CHARS}]+"))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(config.seed), doc_id, text_or_empty(text)).alias("key"),
    ]


def _with_budgets_and_offsets(metrics_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add the source's budget and `before`, the total word count of its preceding documents in key order.

    Keys are uniformly distributed, so equal-width ranges are balanced. Larger sources get more ranges to avoid skew.
    """
    metrics_df = materialize(metrics_df)
    df = lookup_join(
        metrics_df,
        _compute_source_budgets(metrics_df, config),
        "origin",
        spread_by=["key"],
    )
    df = df.withColumn(
        "range", F.floor(hash_to_unit_interval(F.col("key")) * F.col("ranges"))
    )
    range_totals_df = df.groupBy("origin", "range").agg(F.sum("size").alias("words"))
    range_offset = _exclusive_cumulative_sum(
        "words", Window.partitionBy("origin").orderBy("range")
    )
    offset_in_range = _exclusive_cumulative_sum(
        "size", Window.partitionBy("origin", "range").orderBy("key", "doc_id", "size")
    )
    df = df.join(
        range_totals_df.select("origin", "range", range_offset.alias("start")),
        ["origin", "range"],
    )
    return df.withColumn("before", F.col("start") + offset_in_range)


def _compute_source_budgets(metrics_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's word `target`, full `epochs`, remainder (`rest`) and number of key `ranges`."""
    sources_df = metrics_df.groupBy("origin.source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources_df = materialize(config.weights(sources_df))
    corpus_stats = sources_df.agg(
        F.sum("source_size"), F.sum("documents"), F.min("weight")
    ).first()
    total_words, total_docs, min_weight = (value or 0 for value in corpus_stats)
    if min_weight < 0:
        raise ValueError("weights must not be negative")

    capacity = F.col("source_size") * float(config.max_epochs)
    target = F.least(
        capacity,
        F.col("weight")
        * _solve_words_per_weight(sources_df, capacity, config.scale * total_words),
    )
    budget = F.round(target).cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    total_ranges = _RANGES_PER_PARTITION * int(
        metrics_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return sources_df.select(
        F.struct("source").alias("origin"),
        "source_size",
        target.alias("target"),
        F.call_function("div", budget, epoch_size).alias("epochs"),
        (budget % epoch_size).alias("rest"),
        F.ceil(F.col("documents") / max(total_docs, 1) * total_ranges).alias("ranges"),
    )


def _solve_words_per_weight(
    sources_df: DataFrame, capacity: Column, total_budget: float
) -> float:
    """Solve for words per unit weight by water-filling: raise the rate until uncapped sources cover the shortfall."""
    rate = 0.0
    while True:
        is_capped = capacity < F.col("weight") * rate
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (total_budget - capped_words) / uncapped_weight <= rate
        ):
            return rate
        rate = (total_budget - capped_words) / uncapped_weight


def _exclusive_cumulative_sum(col_name: str, window_spec) -> Column:
    return F.sum(col_name).over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(col_name)


def _sampled_word_count() -> Column:
    return F.col("epochs") * F.col("size") + F.least(
        "size", F.greatest(F.col("rest") - F.col("before"), F.lit(0))
    )


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    word_end_pattern = f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])"
    return F.array_join(
        F.slice(F.split(text, word_end_pattern), 1, max_words.cast("int")), ""
    )
