from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from wickline.llm import mixing, queries


def size(text):
    return len((text or "").encode().split())


def expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(plan, source_text_pairs):
    source_sizes, sampled_sizes = Counter(), Counter()
    for source, text in source_text_pairs:
        source_sizes[source] += size(text)
    targets = expected_targets(source_sizes)
    assert len(plan) == len(source_text_pairs)
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


@pytest.fixture
def odd_rows():
    rows = [
        (n, generate_text(n, 5 + n % 40), "en", ["hot", "hot", "Z", "é", None][n % 5])
        for n in range(200)
    ]
    rows += [
        (200, None, None, "hot"),
        (201, " \t\n", "en", "blank"),
        (None, "no id here", "en", "Z"),
    ]
    return (
        rows
        + [rows[0]] * 3
        + [(202, generate_text(1, 30_000), "en", "long")]
        + [(203, "a b c d e f g", "en", "twins")] * 6
    )


def test_sample_mix_meets_word_count_targets(spark, sample_dir):
    docs = stored_rows(sample_dir, "documents")
    plan = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc["doc_id"]: size(doc["text"]) for doc in docs
    }
    assert_meets_targets(plan, [(doc["source"], doc["text"]) for doc in docs])


def test_edge_case_rows_meet_targets_regardless_of_partitioning(
    spark, settings, odd_rows
):
    docs = with_conflicting_columns(make_documents(spark, odd_rows))
    plan = mixing.plan_mix(docs, queries.MIX_CONFIG).collect()
    assert_meets_targets(plan, [(row[3], row[1]) for row in odd_rows])
    with settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        assert Counter(
            mixing.plan_mix(docs.repartition(5), queries.MIX_CONFIG).collect()
        ) == Counter(plan)


@pytest.mark.parametrize("scale", [0.55, 2.3])
def test_mix_matches_sequential_sampling_of_each_source_in_hash_order(
    spark, odd_rows, scale
):
    docs = with_conflicting_columns(make_documents(spark, odd_rows))
    config = mixing.MixConfig(
        lambda sources_df: sources_df.withColumn("weight", F.col("source_size")), scale
    )
    rows_by_source = defaultdict(list)
    expected = Counter()
    for row in docs.orderBy(
        F.xxhash64(F.lit(0), "doc_id", F.coalesce("text", F.lit("")))
    ).collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        budget = int(scale * sum(size(row.text) for row in rows) + 0.5)
        for epoch in range(3):
            for row in rows:
                if words := tuple((row.text or "").encode().split()[:budget]):
                    expected[row.doc_id, epoch, words] += 1
                    budget -= len(words)

    mixed_df = mixing.mix(docs, config)
    assert mixed_df.select("document.*").columns == docs.columns
    actual = Counter(
        (doc.doc_id, epoch, tuple(doc.text.encode().split()))
        for doc, epoch, _ in mixed_df.collect()
    )
    assert actual == expected


def test_excludes_unweighted_sources_and_respects_max_epochs(spark):
    docs = make_documents(
        spark, [(1, "a b", "en", "kept"), (2, "c d e f g h i j", "en", "other")]
    )
    plan = mixing.plan_mix(
        docs, mixing.MixConfig(mixing.named_weights({"kept": 1}), max_epochs=3)
    )
    assert {(row.doc_id, row.target, row.taken) for row in plan.collect()} == {
        (1, 6.0, 6),
        (2, 0.0, 0),
    }


def test_empty_input_returns_empty_plan(spark):
    assert mixing.plan_mix(make_documents(spark, []), queries.MIX_CONFIG).isEmpty()
