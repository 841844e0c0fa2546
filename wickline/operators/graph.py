"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators.joins import lookup_join, size_in_bytes
from wickline.scratch import materialize


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve (node, target) pointers, one per node, to their terminal nodes by pointer jumping.

    Returns (node, target, hops, arrived). Each iteration replaces a target with that target's own target,
    which doubles the distance covered. Every iteration resolves at least one of any remaining acyclic paths,
    so paths still unresolved after an iteration without progress lead into a cycle.
    """
    paths = materialize(
        pointers.withColumns({"hops": F.lit(1).cast("long"), "arrived": F.lit(False)})
    )
    previous_count = None
    while (unresolved_count := paths.filter(~F.col("arrived")).count()) not in (
        0,
        previous_count,
    ):
        previous_count = unresolved_count
        next_hops = paths.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "arrived").alias("onward"),
        )
        extended = lookup_join(
            paths.filter(~F.col("arrived")), next_hops, "target", "left"
        ).select(
            "node",
            F.coalesce("onward.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.coalesce("onward.arrived", F.lit(True)).alias("arrived"),
        )
        paths = materialize(paths.filter("arrived").unionByName(extended))
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected (node, other) edges, labelling each component by one of its nodes.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node merges into the neighbour with the smallest hash, the edges are rewritten between
    these representatives, and the graph shrinks by a constant factor per iteration regardless of its topology.
    """
    reversed_edges = edges.select(
        F.col("other").alias("node"), F.col("node").alias("other")
    )
    active_edges = materialize(
        edges.select("node", "other").union(reversed_edges).distinct()
    )
    contractions = []
    while not contractions or not active_edges.isEmpty():
        representative = F.least(
            _hash_rank("node", len(contractions)),
            F.min(_hash_rank("other", len(contractions))),
        )["name"]
        representatives = materialize(
            active_edges.groupBy("node").agg(representative.alias("component"))
        )
        contractions.append(representatives)
        active_edges = _relabel(active_edges, representatives, "node", "other")
        active_edges = materialize(
            active_edges.filter(F.col("node") != F.col("other")).distinct()
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, labels, "component"))
    return labels.select("node", "component")


def _hash_rank(column: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(column, F.lit(seed)).alias("rank"), F.col(column).alias("name")
    )


def _relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the node IDs in `columns` with their component labels.

    The joins are salted on the original IDs, because a hub's edges are identical once relabelled.
    """
    size, joined_df = size_in_bytes(labels), df
    for column in columns:
        mapping = labels.select(
            F.col("node").alias(column), F.col("component").alias(f"_new_{column}")
        )
        joined_df = lookup_join(
            joined_df,
            mapping,
            column,
            "left",
            size=size,
            spread_by=df.columns,
            skewed_like=df,
        )
    return joined_df.withColumns(
        {name: F.coalesce(f"_new_{name}", name) for name in columns}
    ).select(*df.columns)
