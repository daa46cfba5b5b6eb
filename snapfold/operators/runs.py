"""Run-length encoding and sessionization of ordered rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from snapfold.functions.times import seconds_between
from snapfold.operators.ordered import (
    GroupOrdering,
    count_after,
    count_before,
    next_non_null,
    max_before,
    previous_non_null,
)


def collapse_runs(
    df: DataFrame, ordering: GroupOrdering, state_columns: Sequence[str]
) -> DataFrame:
    """Return the first row of each run of consecutive rows with equal ``state_columns`` (null-safe).

    Adds ``run_number`` (1-based), ``run_length`` and ``next_run``: the state and order columns of
    the following run's first row, or null for the last run.
    """
    current_state = struct(*state_columns)
    with_previous = ordering.scan(
        df, _before=previous_non_null(current_state), _remaining=count_after()
    )
    run_starts = with_previous.filter(~current_state.eqNullSafe(col("_before")))
    runs = ordering.scan(
        run_starts,
        run_number=count_before(),
        next_run=next_non_null(struct(*state_columns, *ordering.order, "_remaining")),
    )
    return runs.select(
        *df.columns,
        (col("run_number") + 1).alias("run_number"),
        (col("_remaining") - coalesce("next_run._remaining", lit(-1))).alias(
            "run_length"
        ),
        col("next_run").dropFields("_remaining").alias("next_run"),
    )


def sessionize(df: DataFrame, ordering: GroupOrdering, gap_seconds: int) -> DataFrame:
    """Add ``session_start``. An inactivity gap of more than ``gap_seconds`` starts a new session.

    The first sort column of ``ordering`` must be the event time.
    """
    time_column = ordering.order[0]
    with_previous = ordering.scan(df, _before=previous_non_null(time_column))
    is_same_session = seconds_between("_before", time_column) <= gap_seconds
    with_starts = with_previous.withColumn(
        "_opens", when(is_same_session, None).otherwise(col(time_column))
    )
    forward_filled = ordering.scan(with_starts, _open=max_before("_opens"))
    return forward_filled.select(
        *df.columns, coalesce("_opens", "_open").alias("session_start")
    )
