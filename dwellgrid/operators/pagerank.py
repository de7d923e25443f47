"""Weighted PageRank with a guaranteed relative error bound."""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.scoring import weighted_sum
from dwellgrid.operators.totals import with_global_aggregates
from dwellgrid.sources.scratch import materialise, materialise_with_metric

_STEPS_PER_CHECKPOINT = 6

# A node's mass before each step since the last checkpoint, and after the final step.
_MASS_COLUMNS = [f"mass_{step}" for step in range(_STEPS_PER_CHECKPOINT + 1)]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank of each ``node`` in ``edges`` (``src``, ``dst``, ``weight``).

    Scores sum to 1, and each has a relative error of at most ``tolerance``. The result also
    includes each node's ``weight_in`` and ``weight_out``. ``edges`` is read multiple times.

    Dangling nodes distribute their score uniformly, which only rescales the solution, so the
    iteration omits that term and solves ``mass = 1 - damping + damping * inflow``. If no mass
    changes by more than ``e * (1 - damping)`` in a step, each is within ``e`` of its limit.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be from 0 to below 1, not {damping}")
    incoming = edges.groupBy("dst").sum("weight").toDF("node", "weight_in")
    outgoing = edges.groupBy("src").sum("weight").toDF("node", "weight_out")
    nodes = materialise(incoming.join(outgoing, "node", "full").fillna(0))

    # Self-loops with a null share keep every node in the result and carry its mass history forward.
    self_loops = nodes.select("node", F.col("node").alias("dst"))
    transitions = materialise(
        edges.withColumnRenamed("src", "node")
        .join(nodes, "node")
        .select("node", "dst", F.try_divide("weight", "weight_out").alias("share"))
        .unionByName(self_loops, allowMissingColumns=True)
    )
    masses = _iterate_until_converged(
        nodes, transitions, damping, tolerance / (2 + tolerance) * (1 - damping)
    )
    scores = with_global_aggregates(masses, masses, F.sum("mass").alias("total"))
    return scores.select("node", F.try_divide("mass", "total").alias("score")).join(
        nodes, "node"
    )


def _iterate_until_converged(
    nodes: DataFrame, transitions: DataFrame, damping: float, threshold: float
) -> DataFrame:
    """Iterate until no mass changes by more than ``threshold``.

    Each checkpoint restarts from the linear combination of recent iterates that minimises the
    residual (reduced rank extrapolation), as long as that beats the plain iteration's error bound.
    """
    deltas = [after - before for before, after in pairwise(map(F.col, _MASS_COLUMNS))]
    convergence_metrics = F.struct(
        F.zeroifnull(F.max(F.abs(deltas[-1]))),
        F.sum(F.abs(deltas[-1])),
        F.array(*(F.sum(a * b) for a in deltas for b in deltas)),
    )
    steps = _step_aggregates(damping)
    masses = nodes
    initial_mass = F.lit(1.0)
    delta_bound = math.inf
    can_extrapolate = True
    while True:
        masses = masses.select("node", initial_mass.alias(_MASS_COLUMNS[0]))
        for aggregates in steps:
            # One shuffle per step: masses are partitioned by node and the transitions shuffle is reused.
            contributions = transitions.join(masses.hint("merge"), "node").groupBy(
                "dst"
            )
            masses = contributions.agg(*aggregates).withColumnRenamed("dst", "node")
        masses, (max_delta, total_delta, inner_products) = materialise_with_metric(
            masses, convergence_metrics
        )
        if max_delta <= threshold:
            return masses.select("node", F.col(_MASS_COLUMNS[-1]).alias("mass"))
        can_extrapolate = can_extrapolate and total_delta <= delta_bound
        delta_bound = total_delta * damping**_STEPS_PER_CHECKPOINT
        initial_mass = (
            _extrapolate_mass(inner_products)
            if can_extrapolate
            else F.col(_MASS_COLUMNS[-1])
        )


def _step_aggregates(damping: float) -> list[list[Column]]:
    """Build the per-step aggregates that preserve a node's mass history and compute its next mass."""
    share = F.col("share")
    previous_masses, steps = [], []
    for before, after in pairwise(_MASS_COLUMNS):
        mass = F.col(before)
        previous_masses.append(F.max(F.when(F.isnull(share), mass)).alias(before))
        inflow = F.zeroifnull(F.sum(mass * share))
        steps.append([*previous_masses, (1 - damping + damping * inflow).alias(after)])
    return steps


def _extrapolate_mass(inner_products: list[float]) -> Column:
    gram = np.reshape(inner_products, (_STEPS_PER_CHECKPOINT, _STEPS_PER_CHECKPOINT))
    regularised_gram = gram / gram.trace() + 1e-13 * np.eye(_STEPS_PER_CHECKPOINT)
    weights = np.linalg.solve(regularised_gram, np.ones(_STEPS_PER_CHECKPOINT))
    return weighted_sum(
        dict(zip(_MASS_COLUMNS[1:], (weights / weights.sum()).tolist()))
    )
