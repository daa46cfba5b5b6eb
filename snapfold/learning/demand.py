"""Weekly demand forecasting per seller."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from snapfold.functions.money import cast_amounts_to_long
from snapfold.functions.sums import exact_sum, total
from snapfold.functions.times import utc_date
from snapfold.models.snapshots import explode_order_items, get_valid_sales_orders


def seller_demand_forecast(
    snapshots: DataFrame, start_date: date, num_weeks: int = 4, decay: float = 0.9
) -> DataFrame:
    """Return actual and forecast units per seller for ``num_weeks`` weeks from ``start_date``.

    Applies exponential smoothing to the square roots of past weekly units and squares the result.
    Each week has ``decay`` times the weight of the next. The square root transform dampens
    promotional spikes and keeps the forecast near the median, which minimises absolute error.
    After a seller's first sale, weeks with no sales count as 0.
    """
    week, units = col("week"), col("units")
    weekly_df = (
        explode_order_items(
            get_valid_sales_orders(snapshots, ["seller_id", "quantity"])
        )
        .filter(col("seller_id").isNotNull() & (col("quantity") > 0))
        .withColumn(
            "week", floor(datediff(utc_date("created_time"), lit(start_date)) / 7)
        )
        .groupBy("seller_id", "week")
        .agg(exact_sum("quantity").alias("units"))
    )
    weighted_sqrt_sum = F.sum(
        when(week < 0, F.pow(lit(decay), -1 - week) * sqrt(units))
    )
    total_weight = (1 - F.pow(lit(decay), -F.min(week))) / (1 - decay)
    forecast_df = weekly_df.groupBy("seller_id").agg(
        (try_divide(weighted_sqrt_sum, total_weight) ** 2).alias("forecast_units"),
        array(
            *[total(when(week == offset, units)) for offset in range(num_weeks)]
        ).alias("actuals"),
    )
    return cast_amounts_to_long(
        forecast_df.filter(col("forecast_units").isNotNull())
        .select("*", posexplode("actuals").alias("ahead", "actual_units"))
        .select(
            "seller_id",
            date_add(lit(start_date), col("ahead") * 7).alias("week_start"),
            "actual_units",
            "forecast_units",
        )
    )
