"""Prices as integer cents, so that sums are exact and independent of row order.

Amounts are multiplied and summed as decimal(38,0) and cast to long only in the final result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, signum, when
from pyspark.sql.types import DecimalType

from snapfold.functions import as_column

EXACT_DECIMAL = DecimalType(38, 0)
# Amounts are clamped to this magnitude to keep their sum from overflowing.
_OUT_OF_RANGE = "1e24"


def _exact_cents(price: Column | str) -> Column:
    return (as_column(price).try_cast("decimal(26,2)") * 100).cast(EXACT_DECIMAL)


def to_cents(price: Column | str) -> Column:
    """Convert a price to cents, rounding half away from zero.

    Returns null if the price is null, NaN or infinite, or if the result overflows a long. Rounding
    uses the decimal string representation, so 1.005 gives 101 although the double is just below it.
    """
    return _exact_cents(price).try_cast("bigint")


def amount_cents(quantity: Column | str, price: Column | str) -> Column:
    """Compute quantity times price in cents as decimal(38,0).

    Returns 0 if either input is null or zero, or if the price is not finite. Amounts are clamped
    to +/-10^24, which keeps totals that include them outside the range of a long.
    """
    quantity = as_column(quantity)
    price = as_column(price)
    limit = lit(_OUT_OF_RANGE)
    approx_cents = quantity * price * 100
    return (
        when(
            quantity.isNull() | price.isNull() | (quantity == 0),
            lit(0).cast(EXACT_DECIMAL),
        )
        .when(F.abs(price) >= float("inf"), lit(0).cast(EXACT_DECIMAL))
        .when(
            F.abs(approx_cents) < limit.cast("double"), quantity * _exact_cents(price)
        )
        .otherwise(signum(approx_cents).cast("int") * limit.cast(EXACT_DECIMAL))
    )


def cast_amounts_to_long(df: DataFrame) -> DataFrame:
    """Cast every decimal(38,0) column to long. Values that overflow become null."""
    amount_columns = [
        field.name for field in df.schema if field.dataType == EXACT_DECIMAL
    ]
    return df.withColumns(
        {name: col(name).try_cast("bigint") for name in amount_columns}
    )
