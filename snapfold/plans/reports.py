"""Reports over the recorded order snapshots, implemented in ``snapfold.analytics``."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format, explode, lit

from snapfold.analytics import (
    catalog,
    customers,
    fulfilment,
    history,
    lifecycle,
    quality,
    sales,
    sketches,
)
from snapfold.sinks.tables import replace_table, replace_tables
from snapfold.sources import feeds
from snapfold.workspace import new_scratch_path

# The six-month period covered by the recorded snapshots.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 6, 30)
FIRST_QUARTER_END = datetime(2024, 4, 1, tzinfo=timezone.utc)
HISTORY_END = datetime(2024, 7, 1, tzinfo=timezone.utc)


def order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's snapshot headers, numbered from newest to oldest."""
    return history.order_versions(feeds.order_snapshots(spark, data_dir))


def current_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current items, which can be summed without double counting."""
    return history.current_order_items(feeds.order_snapshots(spark, data_dir))


def shipment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each order's current shipments into shipment lines."""
    return history.shipment_lines(feeds.order_snapshots(spark, data_dir))


def orders_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = FIRST_QUARTER_END
) -> DataFrame:
    """Return each order's point-in-time state alongside the state known at that time."""
    return history.orders_as_of(feeds.order_snapshots(spark, data_dir), as_of)


def order_status_history(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the history table of each order's status periods, and read it back."""
    periods = history.order_status_history(feeds.order_snapshots(spark, data_dir))
    return replace_table(
        periods, output_path or new_scratch_path(spark, "status-history")
    )


def item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of items added, removed or modified after an order was placed."""
    return history.item_changes(feeds.order_snapshots(spark, data_dir))


def offer_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's prices with their validity periods."""
    return history.offer_price_history(feeds.offer_snapshots(spark, data_dir))


def snapshot_validation(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Split the snapshots into clean and quarantine tables, and return the rule violations."""
    valid_df, invalid_df = quality.split_by_validity(
        feeds.order_snapshots(spark, data_dir)
    )
    tables = {"clean": valid_df, "quarantine": invalid_df}
    stored_tables = replace_tables(
        spark, tables, output_path or new_scratch_path(spark, "validated")
    )
    rule_name = explode("broken_rules").alias("rule_name")
    return stored_tables["quarantine"].select("snapshot_id", rule_name, "order_id")


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting snapshots of an order with the same update timestamp."""
    return quality.version_conflicts(feeds.order_snapshots(spark, data_dir))


def feed_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily volume of duplicate, resent, late and stale snapshots."""
    return quality.feed_arrival_report(feeds.order_snapshots(spark, data_dir))


def status_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that move an order back to an earlier lifecycle stage."""
    return quality.status_regressions(feeds.order_snapshots(spark, data_dir))


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders from the same customer."""
    return quality.double_submitted_orders(feeds.order_snapshots(spark, data_dir))


def wide_table_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders fully or partially missing from the wide table, with the reason."""
    return quality.wide_table_gaps(feeds.order_snapshots(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by day, with a rolling seven-day window."""
    return sales.daily_revenue(feeds.order_snapshots(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order value by month, seller and status, with all subtotals."""
    return sales.revenue_cube(feeds.order_snapshots(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue, with order, customer and cancellation metrics."""
    return sales.seller_scorecard(feeds.order_snapshots(spark, data_dir))


def top_variants_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling variants per seller and month."""
    return sales.top_variants_per_seller(feeds.order_snapshots(spark, data_dir))


def variant_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's price for a variant with the list and market prices."""
    return sales.variant_price_comparison(feeds.order_snapshots(spark, data_dir))


def price_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each charged price with the offer price in effect when the order was placed."""
    snapshots = feeds.order_snapshots(spark, data_dir)
    return sales.price_at_order_time(snapshots, feeds.offer_snapshots(spark, data_dir))


def wide_revenue_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much summing the wide table overstates each seller's current order revenue."""
    return sales.wide_revenue_overstatement(feeds.order_snapshots(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders and spend, ranked across all customers."""
    return customers.customer_value(feeds.order_snapshots(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each monthly cohort of new customers."""
    return customers.customer_cohorts(feeds.order_snapshots(spark, data_dir))


def shipment_status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose status is inconsistent with their shipment statuses."""
    return fulfilment.shipment_status_mismatches(feeds.order_snapshots(spark, data_dir))


def fulfilment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's items against its shipment lines."""
    return fulfilment.fulfilment_reconciliation(feeds.order_snapshots(spark, data_dir))


def shipment_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report billing, dispatch and delivery times per order and seller; flag removed shipments."""
    return fulfilment.shipment_milestones(feeds.order_snapshots(spark, data_dir))


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours from payment to delivery, per seller and delivery type."""
    return fulfilment.delivery_lead_times(feeds.order_snapshots(spark, data_dir))


def stalled_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Find open orders that have not been updated for over a week."""
    return fulfilment.stalled_orders(feeds.order_snapshots(spark, data_dir), as_of)


def daily_backlog(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Return the end-of-day count and value of open orders by status."""
    return fulfilment.daily_backlog(
        feeds.order_snapshots(spark, data_dir), start_date, end_date
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each week's orders were paid, billed, shipped and delivered."""
    return lifecycle.order_funnel(feeds.order_snapshots(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of each status transition."""
    return lifecycle.status_transitions(feeds.order_snapshots(spark, data_dir))


def status_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual delivery or cancellation from each order status."""
    return lifecycle.status_outcome_probabilities(
        feeds.order_snapshots(spark, data_dir)
    )


def seller_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per seller, with its current name."""
    return catalog.seller_dimension(feeds.order_snapshots(spark, data_dir))


def variant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group variants that represent the same product, based on SKUs reassigned between them."""
    return catalog.variant_identity_groups(feeds.order_snapshots(spark, data_dir))


def variants_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-purchased variant pairs, with their lift."""
    return catalog.variants_bought_together(feeds.order_snapshots(spark, data_dir))


def frequent_baskets(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Find frequent itemsets of two to four variants ordered together."""
    return catalog.frequent_baskets(feeds.order_snapshots(spark, data_dir), min_orders)


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's centrality in the co-purchase graph."""
    return catalog.copurchase_rank(feeds.order_snapshots(spark, data_dir))


def approx_seller_customers(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Store monthly sketches and estimate distinct customers per seller, by month and overall."""
    monthly_sketches = sketches.monthly_customer_sketches(
        feeds.order_snapshots(spark, data_dir)
    )
    stored_sketches = replace_table(
        monthly_sketches, output_path or new_scratch_path(spark, "customer-sketches")
    )
    monthly_estimates = sketches.estimate_customers(
        stored_sketches, date_format("order_month", "yyyy-MM")
    )
    return monthly_estimates.union(
        sketches.estimate_customers(stored_sketches, lit("all"))
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly percentiles of snapshot arrival lag."""
    return sketches.arrival_lag_percentiles(feeds.order_snapshots(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customer, order, seller and variant keys in the feed."""
    return sketches.hot_keys(feeds.order_snapshots(spark, data_dir))
