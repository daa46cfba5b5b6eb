"""Revenue and pricing reports by day, seller and variant."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    grouping,
    grouping_id,
    lit,
    row_number,
    sequence,
    when,
)

from snapfold.functions.money import to_cents, cast_amounts_to_long
from snapfold.functions.sums import exact_sum, total
from snapfold.functions.times import instant, utc_date, utc_month
from snapfold.models.orders import build_products_table
from snapfold.models.snapshots import (
    get_current_orders,
    is_canceled,
    item_amount,
    explode_order_items,
    order_amount,
    get_valid_sales_orders,
)
from snapfold.operators.asof import join_as_of
from snapfold.operators.joins import null_safe_join
from snapfold.operators.ranks import rank_descending
from snapfold.workspace import materialize

_SELLER_SALE = ("seller_id", "quantity", "sale_price")


def daily_revenue(snapshots: DataFrame) -> DataFrame:
    """Compute order count, cancellations, revenue and rolling 7-day revenue by creation date."""
    orders = get_current_orders(snapshots.withColumn("amount", order_amount()))
    daily_totals = (
        orders.filter(col("created_time").isNotNull())
        .groupBy(utc_date("created_time").alias("day"))
        .agg(
            count("*").alias("order_count"),
            count_if(is_canceled()).alias("canceled_orders"),
            total(when(~is_canceled(), col("amount"))).alias("revenue_cents"),
        )
    )
    # Replicate each day's revenue to the next six days to get a rolling sum without a global sort.
    same_day_metrics = [
        F.max(when(col("days_later") == 0, col(name))).alias(name)
        for name in ("order_count", "canceled_orders", "revenue_cents")
    ]
    rolling_totals = (
        daily_totals.select("*", explode(sequence(lit(0), lit(6))).alias("days_later"))
        .groupBy(date_add("day", "days_later").alias("order_date"))
        .agg(*same_day_metrics, F.sum("revenue_cents").alias("revenue_7d_cents"))
        .filter(col("order_count").isNotNull())
    )
    return cast_amounts_to_long(rolling_totals)


def revenue_cube(snapshots: DataFrame) -> DataFrame:
    """Aggregate orders, units and amounts by month, seller and status, with all subtotals.

    ``grouping_level`` is a bitmask of rolled-up dimensions: 4 for month, 2 for seller and 1 for
    status. Each order has one month, one status and one first item, so distinct order counts are
    additive and the cube needs only sums.
    """
    dimensions = ["order_month", "seller_id", "order_status"]
    base_totals = (
        explode_order_items(get_current_orders(snapshots, _SELLER_SALE))
        .withColumn("order_month", utc_month("created_time"))
        .groupBy(*dimensions)
        .agg(
            count_distinct("order_id").alias("orders_of_seller"),
            count_if(col("item_index") == 0).alias("orders_begun"),
            exact_sum("quantity").alias("units"),
            total(item_amount()).alias("amount_cents"),
        )
    )
    order_count = when(grouping("seller_id") == 1, F.sum("orders_begun"))
    cube = (
        base_totals.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("grouping_level"),
            order_count.otherwise(F.sum("orders_of_seller")).alias("order_count"),
            F.sum("units").alias("units"),
            F.sum("amount_cents").alias("amount_cents"),
        )
        .select("grouping_level", *dimensions, "order_count", "units", "amount_cents")
    )
    return cast_amounts_to_long(cube)


def seller_scorecard(snapshots: DataFrame) -> DataFrame:
    """Report orders, cancellations, deliveries, customers, revenue and revenue rank per seller."""
    sales = (
        explode_order_items(get_current_orders(snapshots, _SELLER_SALE))
        .filter(col("seller_id").isNotNull())
        .groupBy("order_id", "customer_id", "order_status", "seller_id")
        .agg(total(item_amount()).alias("amount"))
    )
    sellers = sales.groupBy("seller_id").agg(
        count("*").alias("order_count"),
        count_if(is_canceled()).alias("canceled_orders"),
        count_if(col("order_status") == "DELIVERED").alias("delivered_orders"),
        (count_if(is_canceled()) / count("*")).alias("cancel_rate"),
        count_distinct("customer_id").alias("customer_count"),
        total(when(~is_canceled(), col("amount"))).alias("revenue_cents"),
    )
    ranked = rank_descending(
        materialize(sellers, "sellers"), "revenue_cents", "revenue_rank"
    )
    return cast_amounts_to_long(ranked)


def top_variants_per_seller(snapshots: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` variants by revenue per seller and month, breaking ties by lowest ID."""
    monthly = (
        explode_order_items(
            get_valid_sales_orders(snapshots, [*_SELLER_SALE, "variant_id"])
        )
        .dropna(subset=["seller_id", "variant_id"])
        .groupBy(
            "seller_id", utc_month("created_time").alias("order_month"), "variant_id"
        )
        .agg(
            exact_sum("quantity").alias("units"),
            total(item_amount()).alias("revenue_cents"),
        )
    )
    # Filtering on the rank lets each task keep only its local top rows before the shuffle.
    rank_window = Window.partitionBy("seller_id", "order_month").orderBy(
        desc("revenue_cents"), "variant_id"
    )
    top_variants = (
        monthly.withColumn("variant_rank", row_number().over(rank_window))
        .filter(col("variant_rank") <= top_n)
        .select(
            "seller_id",
            "order_month",
            "variant_rank",
            "variant_id",
            "units",
            "revenue_cents",
        )
    )
    return cast_amounts_to_long(top_variants)


def variant_price_comparison(snapshots: DataFrame) -> DataFrame:
    """Compare each seller's mean price for a variant with its list price and the all-seller mean.

    Means are weighted by quantity and include only items with a positive quantity and prices.
    """
    orders = get_current_orders(snapshots, [*_SELLER_SALE, "variant_id", "list_price"])
    quantity = col("quantity")
    sale_cents = to_cents("sale_price")
    list_cents = to_cents("list_price")
    by_seller = materialize(
        explode_order_items(orders.filter(~is_canceled()))
        .dropna(subset=["seller_id", "variant_id"])
        .filter((quantity > 0) & (sale_cents > 0) & (list_cents > 0))
        .groupBy("variant_id", "seller_id")
        .agg(
            exact_sum(quantity).alias("units"),
            F.sum(quantity.cast("double") * sale_cents).alias("charged"),
            F.sum(quantity.cast("double") * list_cents).alias("listed"),
        ),
        "prices",
    )
    market_prices = by_seller.groupBy("variant_id").agg(
        (F.sum("charged") / F.sum("units")).alias("market_price"),
        count("*").alias("seller_count"),
    )
    mean_price = col("charged") / col("units")
    comparison = null_safe_join(by_seller, market_prices, ["variant_id"]).select(
        "variant_id",
        "seller_id",
        "units",
        mean_price.alias("mean_price_cents"),
        (col("charged") / col("listed")).alias("list_ratio"),
        (mean_price / col("market_price")).alias("price_index"),
        "seller_count",
    )
    return cast_amounts_to_long(comparison)


def price_at_order_time(snapshots: DataFrame, offers: DataFrame) -> DataFrame:
    """Compare each current item's price with its offer's price as of the order's creation time."""
    orders = get_current_orders(snapshots, ["offer_id", "sale_price"])
    item_prices = explode_order_items(
        orders.filter(col("created_time").isNotNull())
    ).select(
        "order_id",
        "item_index",
        "offer_id",
        "created_time",
        to_cents("sale_price").alias("charged_cents"),
    )
    offer_prices = offers.select(
        "offer_id",
        instant("updated_at").alias("updated_time"),
        col("snapshot_id").alias("offer_snapshot_id"),
        to_cents("sale_price").alias("offered_cents"),
    )
    joined = join_as_of(
        materialize(item_prices, "charged"),
        offer_prices,
        key="offer_id",
        fact_time="created_time",
        version_time="updated_time",
        tie_break="offer_snapshot_id",
        values=["offer_snapshot_id", "offered_cents"],
    )
    comparison_result = (
        when(col("offer_snapshot_id").isNull(), "no_offer")
        .when(col("charged_cents") == col("offered_cents"), "equal")
        .when(col("charged_cents") > col("offered_cents"), "above")
        .when(col("charged_cents") < col("offered_cents"), "below")
        .otherwise("unpriced")
    )
    return joined.select(
        "order_id",
        "item_index",
        "offer_id",
        "offer_snapshot_id",
        "charged_cents",
        "offered_cents",
        comparison_result.alias("verdict"),
    )


def wide_revenue_overstatement(snapshots: DataFrame) -> DataFrame:
    """Compute how much the wide table overstates each seller's revenue versus current orders."""

    def select_amounts(items: DataFrame, is_wide: bool) -> DataFrame:
        return items.select(
            "seller_id", item_amount().alias("cents"), lit(is_wide).alias("wide")
        )

    current_items = explode_order_items(get_current_orders(snapshots, _SELLER_SALE))
    combined = select_amounts(build_products_table(snapshots), True).union(
        select_amounts(current_items, False)
    )
    is_wide_row = col("wide")
    sellers = (
        combined.filter(col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            count_if(is_wide_row).alias("wide_rows"),
            total(when(is_wide_row, col("cents"))).alias("wide_cents"),
            count_if(~is_wide_row).alias("current_rows"),
            total(when(~is_wide_row, col("cents"))).alias("current_cents"),
        )
        .withColumn("difference_cents", col("wide_cents") - col("current_cents"))
    )
    return cast_amounts_to_long(sellers)
