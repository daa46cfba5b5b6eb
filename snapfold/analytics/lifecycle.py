"""Order lifecycle reports: funnel, status transitions and outcome probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    when,
)

from snapfold.functions.times import instant, seconds_between, utc_week
from snapfold.models.snapshots import (
    VERSION_COLUMNS,
    snapshot_histories,
    is_canceled,
    status_to_stage,
    snapshot_versions,
)
from snapfold.operators.ordered import GroupOrdering, max_before, previous_non_null
from snapfold.operators.ranks import describe_groups
from snapfold.operators.runs import collapse_runs
from snapfold.operators.walks import compute_outcome_probabilities
from snapfold.schemas import FINAL_STATUSES, ORDER_STAGES
from snapfold.workspace import materialize


def order_funnel(snapshots: DataFrame) -> DataFrame:
    """Count the orders that ever reached or passed each main stage, by creation week."""
    orders = (
        snapshot_versions(snapshots)
        .groupBy("order_id")
        .agg(
            max_by(
                struct("created_at", "order_status"), struct(*VERSION_COLUMNS)
            ).alias("latest"),
            F.max(when(~is_canceled(), status_to_stage("order_status"))).alias(
                "progress"
            ),
        )
        .select("progress", "latest.*")
    )
    stage_counts = [
        count_if(col("progress") > ORDER_STAGES.index(stage)).alias(
            f"{stage.lower()}_orders"
        )
        for stage in ("PAID", "BILLED", "SENT", "DELIVERED")
    ]
    return (
        orders.groupBy(utc_week(instant("created_at")).alias("order_week"))
        .agg(
            count("*").alias("order_count"),
            *stage_counts,
            count_if(is_canceled()).alias("canceled_orders"),
        )
        .filter(col("order_week").isNotNull())
    )


def _status_histories(snapshots: DataFrame) -> tuple[DataFrame, GroupOrdering]:
    return snapshot_histories(
        snapshots.filter(col("order_status").isNotNull()), "order_status"
    )


def status_transitions(snapshots: DataFrame) -> DataFrame:
    """Summarize each transition: its count, distinct orders and time spent in the source status."""
    transition_key = ["from_status", "to_status"]
    runs = collapse_runs(*_status_histories(snapshots), ["order_status"])
    transitions = materialize(
        runs.filter(col("next_run").isNotNull()).select(
            "order_id",
            col("order_status").alias("from_status"),
            col("next_run.order_status").alias("to_status"),
            seconds_between("updated_time", "next_run.updated_time").alias("seconds"),
        ),
        "moves",
    )
    order_counts = transitions.groupBy(*transition_key).agg(
        count_distinct("order_id").alias("order_count")
    )
    return (
        describe_groups(transitions, transition_key, "seconds", {"median_seconds": 0.5})
        .join(order_counts, transition_key)
        .select(
            *transition_key,
            col("count").alias("move_count"),
            "order_count",
            col("mean").alias("mean_seconds"),
            "median_seconds",
        )
    )


def status_outcome_probabilities(snapshots: DataFrame, steps: int = 50) -> DataFrame:
    """Estimate each status's probability of delivery or cancellation within ``steps`` transitions.

    Statuses are modelled as a Markov chain using observed transition frequencies. History after an
    order's first delivery or cancellation is ignored, making both absorbing states.
    """
    history, ordering = _status_histories(snapshots)
    status = col("order_status")
    with_previous = ordering.scan(
        history,
        source=previous_non_null(status),
        has_ended=max_before(status.isin(*FINAL_STATUSES)),
    )
    # An order's first status is a transition from null, so every status appears as a target.
    transition_counts = materialize(
        with_previous.filter(
            ~col("has_ended").eqNullSafe(True) & ~status.eqNullSafe(col("source"))
        )
        .groupBy("source", status.alias("target"))
        .agg(count("*").alias("weight")),
        "status-moves",
    )
    outcomes = {f"{final.lower()}_probability": final for final in FINAL_STATUSES}
    return compute_outcome_probabilities(
        transition_counts, outcomes, steps
    ).withColumnsRenamed({"state": "order_status", "leaving_weight": "move_count"})
