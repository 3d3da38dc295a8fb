"""Price validity thresholds and price expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Prices below these thresholds are placeholders, such as a price of 1 on an auction listing.
MIN_SALE_PRICE = 10_000
MIN_RENT = 100


def has_price_and_area() -> Column:
    return (col("price") > 0) & (col("sq_feet_in") > 0)


def overall_price_per_sq_foot() -> Column:
    """Return an aggregate of total price divided by total floor area, over listings where both are positive."""
    is_valid = has_price_and_area()
    return F.sum(when(is_valid, col("price"))) / F.sum(
        when(is_valid, col("sq_feet_in"))
    )
