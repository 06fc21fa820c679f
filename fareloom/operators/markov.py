"""Compute removal effects in a Markov chain estimated from observed paths.

Removing a state loses exactly the paths that reach it and would have converted from there. The number that reach it is
its visit count divided by the expected visits to it in a random walk starting there. That expectation requires solving
one sparse linear system per state, and the conversion probabilities require one more.

States are sharded across tasks. Each task holds the table of distinct transitions and a few vectors, and never
materializes a dense transition matrix.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, explode, lit, sequence

from fareloom.session import get_shuffle_partitions

_STATES_PER_TASK = 100
_KRYLOV_SUBSPACE_SIZE = 30
_CONVERGENCE_TOLERANCE = 1e-13


def compute_removal_losses(transitions_df: DataFrame) -> DataFrame:
    """Compute, for each `state`, the expected number of conversions `lost` if every transition into it fails.

    `transitions_df` holds the transition count (`moves`) from an `origin` (null for the start state) to a `target`,
    and how many of those transitions ended in a conversion there (`successes`). It is read twice.
    """
    (n_states,) = transitions_df.agg(count_distinct("target")).first()
    n_shards = min(
        n_states // _STATES_PER_TASK + 1,
        get_shuffle_partitions(transitions_df.sparkSession),
    )

    # Nested so that it is pickled by value, and executors do not need this package installed.
    def solve_shard(table: pa.Table) -> pa.Table:
        states = pc.unique(table["target"]).sort()
        origin, target = (
            pc.index_in(table[name], states).fill_null(-1).to_numpy()
            for name in ("origin", "target")
        )
        counts = table["moves"].to_numpy()
        has_origin = origin >= 0
        scale = np.sqrt(np.bincount(target, counts))
        conversions = np.bincount(target, table["successes"].to_numpy()) / scale
        origin, target = origin[has_origin], target[has_origin]
        weights = counts[has_origin] / (scale[origin] * scale[target])

        def solve_gcr(residual: np.ndarray) -> np.ndarray:
            """Solve by generalized conjugate residuals. The visit-scaled system is positive definite, so it converges."""
            solution = np.zeros(len(states))
            directions = []
            tolerance = _CONVERGENCE_TOLERANCE * np.linalg.norm(residual)
            while np.linalg.norm(residual) > tolerance:
                direction = residual
                matvec = residual - np.bincount(
                    origin, weights * residual[target], len(states)
                )
                for prev_direction, prev_matvec in directions:
                    projection = matvec @ prev_matvec
                    direction = direction - projection * prev_direction
                    matvec = matvec - projection * prev_matvec
                direction, matvec = np.array([direction, matvec]) / np.linalg.norm(
                    matvec
                )
                solution = solution + (residual @ matvec) * direction
                residual = residual - (residual @ matvec) * matvec
                directions = [*directions, (direction, matvec)][-_KRYLOV_SUBSPACE_SIZE:]
            return solution

        indices = np.arange(table["share"][0].as_py(), len(states), n_shards)
        expected_visits = np.array(
            [solve_gcr(np.eye(1, len(states), i)[0])[i] for i in indices]
        )
        return pa.table(
            {
                "state": states.take(indices),
                "lost": (scale * solve_gcr(conversions))[indices] / expected_visits,
            }
        )

    replicated_df = transitions_df.withColumn(
        "share", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    shards = replicated_df.repartition(n_shards, "share").groupBy("share")
    return shards.applyInArrow(solve_shard, "state string, lost double")
