"""Test joins, ranking, graph traversal and change detection against plain Python references."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.rows import make_candle, day, make_dataframe, collect_sorted_rows, update
from wickline.operators import graph
from wickline.operators.graph import connected_components, resolve_pointers
from wickline.operators.joins import lookup_join
from wickline.operators.ranking import compute_exact_medians, with_row_number
from wickline.operators.upsert import count_upsert_effects, replay_upserts
from wickline.schemas import CANDLE_KEY, CANDLE_UPDATES, CANDLES
from wickline.scratch import materialize

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half of the rows share one join key and some keys are null."""
    return spark.range(8_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 13 > 0 THEN id % 500 END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(400).selectExpr("id AS key", "repeat('x', 100) AS text")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(settings, facts, dimension, how):
    with settings(NO_BROADCAST):
        assert collect_sorted_rows(
            lookup_join(facts, dimension, "key", how)
        ) == collect_sorted_rows(facts.join(dimension, "key", how))


def test_salted_lookup_spreads_hot_key_across_partitions(settings, facts, dimension):
    with settings(
        NO_BROADCAST | NO_COALESCING | {"spark.sql.shuffle.partitions": "32"}
    ):
        partition_sizes = (
            lookup_join(facts, dimension, "key", "left")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(size for _, size in partition_sizes.collect()) < 8_000 / 5


@pytest.mark.parametrize(("limit", "broadcast"), [("1MB", True), ("20k", False)])
def test_lookup_broadcasts_only_when_measured_size_fits_threshold(
    settings, facts, dimension, capsys, limit, broadcast
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": limit}):
        lookup_join(facts, dimension, "key").explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast


def test_row_numbers_are_consecutive_across_partitions(settings, facts):
    df = facts.dropna().withColumn("score", F.col("id") % 7)
    with settings(NO_COALESCING):
        numbered = with_row_number(df, ["key"], [F.desc("score"), "id"])
        actual = collect_sorted_rows(
            numbered, "key", "place", "score", "id", "group_size"
        )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[2], row[3]))
    group_sizes = Counter(key for (key,) in collect_sorted_rows(df, "key"))
    assert [(row[0], row[1], row[4]) for row in actual] == [
        (key, index + 1, size)
        for key, size in group_sizes.items()
        for index in range(size)
    ]


def test_medians_are_exact_beyond_sketch_accuracy(spark):
    df = spark.range(120_006).selectExpr(
        "CASE WHEN id < 1 THEN 0 WHEN id < 3 THEN 1 WHEN id < 60004 THEN 2 ELSE 3 END AS key",
        "CASE WHEN id % 1000 = 999 THEN NULL WHEN id % 5 = 0 THEN 0 ELSE hash(id) END AS value",
    )
    groups = {}
    for key, value in collect_sorted_rows(df.dropna()):
        groups.setdefault(key, []).append(value)
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert collect_sorted_rows(compute_exact_medians(df, ["key"], "value")) == expected


def test_resolve_pointers_handles_long_chains_and_cycles(spark):
    chain = [(node, node + 1) for node in range(100)]
    cycles = [(200, 201), (201, 202), (202, 200), (199, 200), (300, 300)]
    paths = resolve_pointers(
        spark.createDataFrame(chain + cycles, "node long, target long")
    )
    assert collect_sorted_rows(paths.filter("arrived"), "node", "target", "hops") == [
        (node, 100, 100 - node) for node in range(100)
    ]
    assert collect_sorted_rows(paths.filter("NOT arrived"), "node") == sorted(
        (node,) for node, _ in cycles
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = [(node, node + 1) for node in range(60)]
    star = [(1_000, leaf) for leaf in range(1_001, 1_200)]
    cycle = [(2_000, 2_001), (2_001, 2_002), (2_002, 2_000), (2_001, 2_000)]
    labelled = connected_components(
        spark.createDataFrame(path + star + cycle, "node long, other long")
    )
    component_stats = (
        labelled.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(component_stats) == [
        (0, 60, 61),
        (1_000, 1_199, 200),
        (2_000, 2_002, 3),
    ]


def test_relabel_avoids_partition_skew_for_high_degree_node(spark, settings):
    edges = spark.range(1, 8_001).selectExpr("id AS node", "0L AS other")
    labels = spark.range(8_001).selectExpr("id AS node", "id DIV 10000 AS component")
    with settings(NO_BROADCAST | NO_COALESCING):
        relabelled = graph._relabel(materialize(edges), labels, "node", "other")
        edge_counts = Counter(
            map(tuple, relabelled.withColumn("task", F.spark_partition_id()).collect())
        )
    assert (
        {key[:2] for key in edge_counts} == {(0, 0)}
        and edge_counts.total() == 8_000
        and max(edge_counts.values()) < 4_500
    )


@pytest.mark.parametrize("id_spacing", [1, 9_000, 10**9])
def test_replay_matches_sequential_upserts(spark, id_spacing):
    rng = random.Random(id_spacing)
    prices = [None, 0.0, -0.0, 1.0, 1.0, 2.0]
    stored = [make_candle("A", day(n), rng.choice(prices)) for n in range(0, 30, 2)]
    updates = [
        update(
            n * id_spacing,
            rng.choice([5, 6, 7]),
            "A",
            day(rng.choice([0, rng.randrange(30)])),
            rng.choice(prices),
        )
        for n in range(150)
    ]

    table = {row["ts"]: (row["job_run_id"], row["close"]) for row in stored}
    outcomes = Counter()
    for incoming in sorted(
        updates, key=lambda row: (row["job_run_id"], row["update_id"])
    ):
        existing = table.get(incoming["ts"])
        outcome = (
            "inserted"
            if existing is None
            else "unchanged" if existing[1] == incoming["close"] else "updated"
        )
        outcomes[incoming["job_run_id"], outcome] += 1
        if outcome != "unchanged":
            table[incoming["ts"]] = incoming["job_run_id"], incoming["close"]

    updates_df = make_dataframe(spark, CANDLE_UPDATES, updates).withColumnRenamed(
        "update_id", "source_id"
    )
    effects = replay_upserts(
        updates_df, make_dataframe(spark, CANDLES, stored), CANDLE_KEY, ["close"]
    )
    expected_changes = sorted(
        (ts, *state) for ts, state in table.items() if state[0] != 1
    )
    final_changes = effects.filter("is_final AND changed_by IS NOT NULL")
    assert (
        collect_sorted_rows(final_changes, "ts", "changed_by.job_run_id", "close")
        == expected_changes
    )
    count_columns = ("inserted", "updated", "unchanged")
    expected_counts = [
        (run_id, *(outcomes[run_id, name] for name in count_columns))
        for run_id in (5, 6, 7)
    ]
    assert (
        collect_sorted_rows(
            count_upsert_effects(effects, "job_run_id"), "job_run_id", *count_columns
        )
        == expected_counts
    )
