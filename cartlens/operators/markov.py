"""Absorption probabilities and expected steps to absorption for an absorbing Markov chain.

Both solve x = reward + P @ x. Chains of all sizes are solved the same way, using joins on the transition table.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when

from cartlens.operators.joins import lookup_join, with_group_totals
from cartlens.workspace import (
    cached,
    checkpoint,
    bind_to_session,
    clone_session,
    stage,
    get_task_count,
)

# Rewards accumulated along a walk: 1 for successful absorption, and 1 per step.
_REWARDS = ("success", "steps")
_STEPS_PER_CYCLE = 8
_MAX_DOUBLINGS = 40
_MIN_TRANSITIONS_PER_TASK = 50_000
_TOLERANCE = 1e-13


def solve_absorbing_chain(transitions: DataFrame) -> DataFrame:
    """Return each ``state``'s total ``weight``, and the ``success_chance`` and ``expected_steps`` of a walk from it.

    ``transitions`` has one row per integer ``state``, ``next_state`` and ``success``, with a ``weight``.
    A null ``next_state`` marks absorption, successful or not, which must be reachable from every state.

    Long walks need only a few iterations. Self-loops are eliminated in closed form. The transition matrix is then
    squared repeatedly, as long as the table stays about the same size, which collapses long paths. The remaining
    system is solved with a restarted Krylov method, which resolves slowly decaying cycles within a few steps.
    """
    spark = transitions.sparkSession
    transitions = stage(transitions, "moves")
    # Every iteration has about the same size, so use a fixed partition count instead of adaptive execution.
    tasks = min(
        get_task_count(spark), transitions.count() // _MIN_TRANSITIONS_PER_TASK + 1
    )
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    transitions = bind_to_session(
        clone_session(spark, {**conf, "spark.sql.shuffle.partitions": str(tasks)}),
        transitions,
    )
    reward_exprs = ("if(success, weight, 0) AS success", "weight AS steps")
    chain = _remove_self_loops(
        transitions.selectExpr("state", "next_state", "weight AS chance", *reward_exprs)
    )
    max_transitions = 2 * chain.count()
    for _ in range(_MAX_DOUBLINGS):
        if not 0 < _count_two_step_paths(chain) <= max_transitions:
            break
        chain = _remove_self_loops(_two_step_transitions(chain))
    solution = lookup_join(
        transitions.groupBy("state").agg(F.sum("weight").alias("weight")),
        _solve(chain),
        ["state"],
    )
    return bind_to_session(spark, solution).selectExpr(
        "state",
        "weight",
        "greatest(least(success, 1D), 0D) AS success_chance",
        "greatest(steps, 1D) AS expected_steps",
    )


def _remove_self_loops(chain: DataFrame) -> DataFrame:
    """Return an equivalent chain with one row per transition to another state and one absorption row per state.

    The absorption row holds all of the state's rewards. A state with exit probability q is occupied for 1 / q steps
    on average. Computing q as a sum, rather than by subtracting from 1, avoids catastrophic cancellation.
    """
    is_exit = ~col("state").eqNullSafe(col("next_state"))
    chain = checkpoint(
        chain.groupBy("state", "next_state").agg(
            *(F.sum(c).alias(c) for c in ("chance", *_REWARDS))
        )
    )
    with_exits = with_group_totals(
        chain, ["state"], leaving=F.sum(when(is_exit, col("chance")))
    )
    transient = with_exits.where("next_state != state").selectExpr(
        "state", "next_state", "chance / leaving AS chance"
    )
    absorbing = with_exits.groupBy("state").agg(
        expr("sum(if(next_state IS NULL, chance, 0) / leaving) AS chance"),
        *(expr(f"sum({reward} / leaving) AS {reward}") for reward in _REWARDS),
    )
    return stage(
        transient.where("chance > 0")
        .unionByName(absorbing, allowMissingColumns=True)
        .fillna(0, _REWARDS),
        "chain",
    )


def _count_two_step_paths(chain: DataFrame) -> float:
    endpoints = chain.where("next_state IS NOT NULL").selectExpr(
        "stack(2, state, 0D, next_state, 1D) AS (state, arriving)"
    )
    path_counts = endpoints.groupBy("state").agg(
        expr("sum(arriving) * sum(1 - arriving) AS paths")
    )
    return path_counts.agg(F.sum("paths")).first()[0] or 0


def _two_step_transitions(chain: DataFrame) -> DataFrame:
    first_hop = chain.selectExpr(
        "state AS origin", "next_state AS state", "chance AS first"
    ).where("state IS NOT NULL")
    two_hop = lookup_join(first_hop, chain, ["state"]).selectExpr(
        "origin AS state",
        "next_state",
        *(f"first * {column} AS {column}" for column in ("chance", *_REWARDS)),
    )
    return two_hop.unionByName(chain.where("next_state IS NULL"))


def _solve(chain: DataFrame) -> DataFrame:
    """Solve for the expected rewards by value iteration, accelerated with restarted reduced rank extrapolation."""
    iterates = chain.where("next_state IS NULL").selectExpr(
        "state", *(f"{reward} AS {reward}0" for reward in _REWARDS)
    )
    transitions = chain.selectExpr("*", "next_state IS NULL AS ends").withColumn(
        "source", coalesce("next_state", "state")
    )
    min_residuals = dict.fromkeys(_REWARDS, math.inf)
    with cached(transitions.repartition("source")) as transitions:
        while True:
            for step in range(_STEPS_PER_CYCLE):
                iterates = _value_iteration_step(transitions, iterates, step)
            iterates = checkpoint(iterates)
            gram_matrices = _residual_gram_matrices(iterates)
            if all(
                gram_matrices[reward][-1, -1] <= _TOLERANCE**2 for reward in _REWARDS
            ):
                return iterates.selectExpr(
                    "state",
                    *(f"{reward}{_STEPS_PER_CYCLE} AS {reward}" for reward in _REWARDS),
                )
            extrapolated = []
            for reward in _REWARDS:
                weights, min_residuals[reward] = _extrapolation_weights(
                    gram_matrices[reward], min_residuals[reward]
                )
                latest = col(f"{reward}{_STEPS_PER_CYCLE}")
                correction = sum(
                    weight * (col(f"{reward}{n}") - latest)
                    for n, weight in enumerate(weights, 1)
                )
                extrapolated.append(
                    greatest(latest + correction, lit(0.0)).alias(f"{reward}0")
                )
            iterates = iterates.select("state", *extrapolated)


def _value_iteration_step(
    transitions: DataFrame, iterates: DataFrame, step: int
) -> DataFrame:
    """Add each reward's next iterate (``success1`` after ``success0``). Absorption rows pass earlier ones through."""
    previous_cols = (
        expr(f"max(if(ends, {name}, NULL)) AS {name}") for name in iterates.columns[1:]
    )
    next_cols = (
        expr(f"sum(if(ends, {reward}, chance * {reward}{step})) AS {reward}{step + 1}")
        for reward in _REWARDS
    )
    source_values = iterates.withColumnRenamed("state", "source").hint("shuffle_hash")
    return (
        transitions.join(source_values, "source")
        .groupBy("state")
        .agg(*previous_cols, *next_cols)
    )


def _residual_gram_matrices(iterates: DataFrame) -> dict[str, np.ndarray]:
    """Return each reward's Gram matrix of relative changes between consecutive iterates, averaged over states."""
    steps = range(_STEPS_PER_CYCLE)
    residuals = iterates.selectExpr(
        *(
            f"({reward}{n + 1} - {reward}{n}) / greatest({reward}0, {reward}{_STEPS_PER_CYCLE}, 1e-300) AS {reward}{n}"
            for reward in _REWARDS
            for n in steps
        )
    )
    products = (
        f"avg({reward}{i} * {reward}{j})"
        for reward in _REWARDS
        for i in steps
        for j in steps
    )
    means = residuals.selectExpr(*products).first()
    return dict(
        zip(
            _REWARDS,
            np.nan_to_num(np.array(means, float)).reshape(-1, len(steps), len(steps)),
        )
    )


def _extrapolation_weights(
    gram: np.ndarray, min_residual: float
) -> tuple[list[float], float]:
    """Return the extrapolation weights and the smallest squared residual so far.

    The last iterate's weight is omitted, since the weights sum to 1. An extrapolation that does not halve
    ``min_residual`` is rejected, so the worst case is plain value iteration, which always converges.
    """
    basis = np.vstack([np.eye(len(gram) - 1), -np.ones(len(gram) - 1)])
    weights = np.linalg.lstsq(basis.T @ gram @ basis, -basis.T @ gram[-1], rcond=1e-14)[
        0
    ]
    all_weights = np.append(weights, 1 - weights.sum())
    residual = abs(all_weights @ gram @ all_weights)
    return (
        (weights.tolist(), residual)
        if residual <= min_residual / 2
        else ([0.0] * len(weights), min_residual)
    )
