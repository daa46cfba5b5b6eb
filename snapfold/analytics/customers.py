"""Customer value and cohort retention reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    months_between,
)

from snapfold.functions.money import cast_amounts_to_long
from snapfold.functions.times import utc_month
from snapfold.models.snapshots import order_amount, get_valid_sales_orders
from snapfold.operators.ordered import GroupOrdering, count_before, sum_before
from snapfold.workspace import materialize


def _customer_orders(snapshots: DataFrame) -> DataFrame:
    orders = get_valid_sales_orders(snapshots.withColumn("amount", order_amount()))
    return orders.filter(col("customer_id").isNotNull())


def customer_totals(snapshots: DataFrame) -> DataFrame:
    """Aggregate valid sales orders per customer: count, first and last order time, and revenue."""
    return (
        _customer_orders(snapshots)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.min("created_time").alias("first_order"),
            F.max("created_time").alias("last_order"),
            F.sum("amount").alias("revenue_cents"),
        )
    )


def customer_value(snapshots: DataFrame) -> DataFrame:
    """Rank ``customer_totals`` by descending revenue and add cumulative revenue."""
    customers = materialize(customer_totals(snapshots), "customers")
    with_sort_key = customers.withColumn("richest_first", -col("revenue_cents"))
    ordering = GroupOrdering(with_sort_key, [], ["richest_first", "customer_id"])
    ranked = ordering.scan(
        with_sort_key, ahead=count_before(), cents_ahead=sum_before("revenue_cents")
    )
    result = ranked.select(
        *customers.columns,
        (col("ahead") + 1).alias("revenue_rank"),
        (col("cents_ahead") + col("revenue_cents")).alias("running_cents"),
    )
    return cast_amounts_to_long(result)


def customer_cohorts(snapshots: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts defined by first order month."""
    # The per-customer set and per-cohort window are both bounded by the number of calendar months.
    months = collect_set(utc_month("created_time")).alias("months")
    activity = (
        _customer_orders(snapshots)
        .groupBy("customer_id")
        .agg(months)
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.withColumn("cohort_size", cohort_size).withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )
