"""Graph algorithms built from joins and aggregations. No step collects a node's neighbours into a single task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    pmod,
    when,
    xxhash64,
)

from cartlens.operators.joins import lookup_join, with_group_totals
from cartlens.workspace import cached, checkpoint, bind_to_session, clone_session, stage

_STEPS_PER_CHECKPOINT = 10
_FEWEST_LINKS_PER_TASK = 50_000
_MOST_LINKS_PER_TASK = 1_000_000
_LINKS_PER_PART = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with the smallest node in its ``component``.

    Alternates large-star and small-star steps (Kiveris et al., SoCC 2014) until each component is a star
    centred on its smallest node. Even a long chain converges in a logarithmic number of iterations.
    """
    edges = edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    ).where("a != b")
    while True:
        edges = stage(_small_star(checkpoint(_large_star(edges))), "components")
        if _is_star_forest(edges):
            roots = edges.selectExpr("b AS node", "b AS component").distinct()
            return edges.selectExpr("a AS node", "b AS component").unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
    edges_with_min = with_group_totals(
        symmetric_edges, ["a"], smallest=F.min(least("a", "b"))
    )
    return (
        edges_with_min.where("b > a").selectExpr("b AS a", "smallest AS b").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = with_group_totals(edges, ["a"], smallest=F.min("b"))
    return edges_with_min.selectExpr(
        "if(b = smallest, a, b) AS a", "smallest AS b"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, a, true, b, false) AS (node, points_down)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("points_down").alias("points_down")
    )
    return degrees.where("points_down AND degree > 1").isEmpty()


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` from ``links`` (``source``, ``target``, positive ``weight``).

    Dangling nodes teleport uniformly to all nodes. Scores sum to 1, and iteration stops once the L1 error
    is guaranteed to be below ``tolerance``. Links are partitioned once, with salting for high-degree nodes,
    so only scores are shuffled between iterations. Neither nodes nor links are broadcast.
    """
    spark = nodes.sparkSession
    transitions = checkpoint(_transition_weights(nodes, links, damping))
    stats = transitions.selectExpr(
        "count(*)",
        "count_if(share = 0)",
        "count_if(share = 0 AND linked)",
        "max(parts)",
    )
    num_transitions, num_nodes, linked_mass, max_salt_buckets = stats.first()
    scores = transitions.where("share = 0").selectExpr(
        "source", "parts", "linked", "1D AS score"
    )
    if num_nodes == 0:
        return scores.selectExpr("source AS node", "score")

    # Every iteration has the same known size, so use a fixed partition count instead of adaptive execution.
    # Each task adds driver overhead per iteration, so use more tasks than cores only when memory requires it.
    cores = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_transitions / _FEWEST_LINKS_PER_TASK),
    )
    tasks = max(cores, math.ceil(num_transitions / _MOST_LINKS_PER_TASK))
    session = clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": str(tasks),
            "spark.sql.adaptive.enabled": "false",
        },
    )
    mass, delta = num_nodes, math.inf
    keys = ["source", "part"] if max_salt_buckets > 1 else ["source"]
    with cached(
        bind_to_session(session, transitions).repartition(tasks, *keys)
    ) as partitioned_transitions:
        while 2 * damping / (1 - damping) * delta > tolerance * mass:
            # Updating the teleport mass only at checkpoints avoids an action per step and gives the same limit.
            teleport = (mass - damping * linked_mass) / num_nodes
            for _ in range(_STEPS_PER_CHECKPOINT):
                scores = _page_rank_step(
                    partitioned_transitions, scores, keys, teleport
                )
            scores = checkpoint(scores)
            totals = scores.selectExpr(
                "sum(score)", "sum(if(linked, score, 0))", "sum(abs(score - previous))"
            )
            mass, linked_mass, delta = totals.first()
    return bind_to_session(spark, scores).select(
        col("source").alias("node"), (col("score") / mass).alias("score")
    )


def _transition_weights(
    nodes: DataFrame, links: DataFrame, damping: float
) -> DataFrame:
    """Compute each link's ``share`` of its source's score. Zero-weight self-loops keep every node in the result."""
    links = links.unionByName(
        nodes.selectExpr("node AS source", "node AS target", "0 AS weight")
    )
    salt_buckets = ceil(count("*") / _LINKS_PER_PART)
    totals = links.groupBy("source").agg(
        F.sum("weight").alias("total"), salt_buckets.alias("parts")
    )
    return lookup_join(links, totals.hint("merge"), ["source"]).select(
        "source",
        "target",
        "parts",
        pmod(xxhash64("target"), "parts").alias("part"),
        when(col("weight") > 0, damping * col("weight") / col("total"))
        .otherwise(0)
        .alias("share"),
        (col("total") > 0).alias("linked"),
    )


def _page_rank_step(
    transitions: DataFrame, scores: DataFrame, keys: list[str], teleport: float
) -> DataFrame:
    if "part" in keys:
        scores = scores.selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
    self_loop_cols = {"previous": "score", "parts": "parts", "linked": "linked"}
    return (
        transitions.join(scores.select(*keys, "score").hint("shuffle_hash"), keys)
        .groupBy(col("target").alias("source"))
        .agg(
            (expr("sum(score * share)") + teleport).alias("score"),
            *(
                expr(f"max(if(share = 0, {column}, NULL)) AS {name}")
                for name, column in self_loop_cols.items()
            ),
        )
    )
