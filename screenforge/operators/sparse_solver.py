"""Distributed solver for sparse, symmetric, positive definite linear systems.

Each iteration costs a join and an aggregation, so the iteration count should be low. The method is
diagonally preconditioned conjugate gradient with *deflation*: the unknowns belong to a few groups, and
each group's common offset, the slowest component to converge, is solved exactly in every iteration. See
Saad et al., "A Deflated Version of the Conjugate Gradient Algorithm", SIAM J. Sci. Comput. 2000.

As in that paper, ``x`` is the current solution, ``r`` its residual and ``p`` the search direction;
``q`` is the matrix-vector product ``A @ p``.
"""

from math import sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from screenforge.errors import NotConvergedError
from screenforge.operators.joins import ROWS_PER_SALT, lookup_join, union_all
from screenforge.session import get_shuffle_partitions
from screenforge.storage.scratch import IterationScope, materialize

MAX_ITERATIONS = 2_000

_EDGE_JOIN_KEY = ["other", "salt"]


def solve_sparse(
    nodes: DataFrame,
    edges: DataFrame,
    n_groups: int,
    max_residual: float,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Solve for ``x`` at each ``node``, to a residual norm of at most ``max_residual``.

    ``nodes`` has columns ``node``, ``group`` (zero-based), ``diagonal`` and ``target``. ``edges`` holds the
    off-diagonal matrix entries as ``node``, ``other`` and ``weight``, in both directions.
    """
    state, edges = _initialize_solver(nodes, edges, range(n_groups), rows_per_salt)
    # Cache the edges partitioned by the join key, so each iteration shuffles only per-node values.
    edges = edges.repartition(
        get_shuffle_partitions(edges.sparkSession), *_EDGE_JOIN_KEY
    )
    edges = edges.sortWithinPartitions(_EDGE_JOIN_KEY).persist()
    try:
        return _iterate_until_converged(state, edges, range(n_groups), max_residual)
    finally:
        edges.unpersist()


def _initialize_solver(
    nodes: DataFrame, edges: DataFrame, groups: range, rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Return the initial state, including each node's ``coupling`` to each group, and the pre-salted edges."""
    salt_counts = edges.groupBy("node").agg(
        F.expr(f"int(ceil(count(*) / {rows_per_salt})) AS salts")
    )
    nodes = materialize(
        nodes.join(salt_counts, "node", "left").fillna(1, ["salts"]), "unknowns"
    )
    edges = materialize(
        lookup_join(
            edges, nodes.selectExpr("node AS other", "group", "salts"), ["other"]
        ).selectExpr(
            "node",
            "other",
            "group",
            "weight",
            "int(pmod(xxhash64(node), salts)) AS salt",
        ),
        "links",
    )
    entries = union_all(
        [edges, nodes.selectExpr("node", "group", "diagonal AS weight")]
    )
    couplings = entries.groupBy("node").agg(
        *[
            F.expr(f"sum(IF(group = {group}, weight, 0D)) AS coupling_{group}")
            for group in groups
        ]
    )
    initial_state = nodes.selectExpr(
        "node", "group", "salts", "diagonal", "0D AS x", "target AS r"
    )
    return materialize(
        initial_state.join(couplings, "node"), "solver-start"
    ), edges.drop("group")


def _iterate_until_converged(
    state: DataFrame, edges: DataFrame, groups: range, max_residual: float
) -> DataFrame:
    group_matrix = np.eye(len(groups))
    group_rhs = np.zeros(len(groups))
    couplings = [f"coupling_{group}" for group in groups]
    for group, rhs, *row in state.groupBy("group").sum("r", *couplings).collect():
        group_matrix[group], group_rhs[group] = row, rhs

    # Use the optimal group offsets as the first search direction, with a step size of 1.
    offsets = np.linalg.solve(group_matrix, group_rhs)
    q_sql = " + ".join(
        f"{_double_literal_sql(offset)} * {coupling}"
        for offset, coupling in zip(offsets, couplings)
    )
    state = state.withColumns(
        {"p": F.expr(_group_lookup_sql(offsets)), "q": F.expr(q_sql)}
    )
    inner_products = _inner_products(groups)
    scope = IterationScope(state.sparkSession)
    for iteration in range(MAX_ITERATIONS):
        observation = Observation()
        with scope.step():
            state = materialize(
                state.observe(observation, *inner_products), "solver-step"
            )
        sums = {
            name: np.array(values, float) for name, values in observation.get.items()
        }

        alpha = sums["scaled"][0] / sums["curvature"] if iteration else 1.0
        state = state.withColumns(
            {
                "x": F.expr(f"x + {_double_literal_sql(alpha)} * p"),
                "r": F.expr(f"r - {_double_literal_sql(alpha)} * q"),
            }
        )
        # The sums were observed before this update. Expand (r - alpha * q)^2 to get their new values.
        square_coeffs = np.array([1, -2 * alpha, alpha**2])
        if sqrt(max(sums["plain"] @ square_coeffs, 0)) <= max_residual:
            return state.select("node", "x")

        beta = sums["scaled"] @ square_coeffs / sums["scaled"][0] if iteration else 0.0
        offsets = np.linalg.solve(
            group_matrix, sums["groups_r"] - alpha * sums["groups_q"]
        )
        direction = F.expr(
            f"r / diagonal + {_group_lookup_sql(offsets)} + {_double_literal_sql(beta)} * p"
        )
        state = _with_matvec_product(state.withColumn("p", direction), edges)
    raise NotConvergedError(
        f"the residual is still above {max_residual} after {MAX_ITERATIONS} steps"
    )


def _with_matvec_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Set ``q`` to the matrix-vector product ``A @ p``."""
    replicated = state.selectExpr(
        "node AS other", "explode(sequence(0, salts - 1)) AS salt", "p"
    )
    off_diag = (
        edges.join(replicated, _EDGE_JOIN_KEY)
        .groupBy("node")
        .agg(F.expr("sum(weight * p) AS linked"))
    )
    return (
        state.join(off_diag, "node", "left")
        .withColumn("q", F.expr("diagonal * p + nvl(linked, 0D)"))
        .drop("linked")
    )


def _inner_products(groups: range) -> list[Column]:
    """Build the inner-product aggregates for one iteration, to be observed while its state is written."""

    def build_sum_sql(term: str) -> str:
        return f"coalesce(sum({term}), 0D)"

    quadratic_terms = ["r * r", "r * q", "q * q"]
    deflation_terms = [
        f"(int(group = {group}) - coupling_{group} / diagonal)" for group in groups
    ]
    metric_terms = {
        "plain": quadratic_terms,
        "scaled": [f"{term} / diagonal" for term in quadratic_terms],
        "groups_r": [f"{term} * r" for term in deflation_terms],
        "groups_q": [f"{term} * q" for term in deflation_terms],
    }
    array_exprs = [
        f"array({', '.join(map(build_sum_sql, terms))}) AS {name}"
        for name, terms in metric_terms.items()
    ]
    return [
        F.expr(sql) for sql in (f"{build_sum_sql('p * q')} AS curvature", *array_exprs)
    ]


def _group_lookup_sql(values: np.ndarray) -> str:
    return f"array({', '.join(map(_double_literal_sql, values))})[group]"


def _double_literal_sql(value: float) -> str:
    return f"({float(value)!r}D)"
