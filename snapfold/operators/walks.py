"""N-step outcome probabilities for a Markov chain with weighted transitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from snapfold.operators.joins import null_safe_join
from snapfold.workspace import materialize


def compute_outcome_probabilities(
    transitions: DataFrame, outcomes: Mapping[str, str], steps: int
) -> DataFrame:
    """Return each ``state`` with its ``leaving_weight`` and outcome probabilities after ``steps``.

    Uses repeated squaring of the transition matrix, so the join count is logarithmic in ``steps``.

    Args:
        transitions: ``source``, ``target`` and ``weight``, one row per pair. A null source only
            declares that the target exists. States with no outgoing transitions are absorbing.
        outcomes: Maps each output column to the state whose probability it holds.
    """
    transitions = materialize(transitions.withColumnRenamed("source", "state"), "moves")
    endpoints = transitions.select("state", "weight").union(
        transitions.select("target", lit(0))
    )
    states = (
        endpoints.dropna().groupBy("state").agg(F.sum("weight").alias("leaving_weight"))
    )
    matrix = null_safe_join(states, transitions, ["state"], "left").select(
        "state",
        coalesce("target", "state").alias("target"),
        coalesce(try_divide("weight", "leaving_weight"), lit(1.0)).alias("chance"),
    )
    probabilities = states.select("state").withColumns(
        {
            name: (col("state") == state).cast("double")
            for name, state in outcomes.items()
        }
    )
    for power in range(steps.bit_length()):
        if power:
            right_matrix = matrix.toDF("state", "end", "onward")
            matrix = materialize(
                _apply_transitions(matrix, right_matrix, ["onward"]).toDF(
                    *matrix.columns
                ),
                "chain",
            )
        if steps >> power & 1:
            probabilities = _apply_transitions(matrix, probabilities, list(outcomes))
    return states.join(probabilities, "state")


def _apply_transitions(
    matrix: DataFrame, values: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Multiply the transition matrix by ``values``, giving each state the expectation over its targets."""
    joined = null_safe_join(
        matrix, values.withColumnRenamed("state", "target"), ["target"]
    )
    expected_values = [
        F.sum(col("chance") * col(name)).alias(name) for name in value_columns
    ]
    return joined.groupBy(values.drop(*value_columns).columns).agg(*expected_values)
