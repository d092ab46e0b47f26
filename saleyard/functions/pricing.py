"""Column expressions for comparing estimates with asking prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, try_divide, when


def to_dollars(logprice: Column | str) -> Column:
    """Convert a log10 price, as used by the models, to dollars."""
    return F.pow(lit(10.0), logprice)


def abs_error(estimate: str = "estimate", price: str = "price") -> Column:
    """Compute the absolute error between estimate and price, in dollars."""
    return F.abs(col(estimate) - col(price))


def rel_error(estimate: str = "estimate", price: str = "price") -> Column:
    """Compute the absolute error as a fraction of the price; null if the price is 0."""
    return try_divide(abs_error(estimate, price), col(price))


def error_columns(estimate: str = "estimate", price: str = "price") -> list[Column]:
    """Return the ``abs_error`` and ``rel_error`` columns."""
    return [
        abs_error(estimate, price).alias("abs_error"),
        rel_error(estimate, price).alias("rel_error"),
    ]


def verdict(estimate: str = "estimate", price: str = "price") -> Column:
    """Label a deal "good" if estimate >= price, else "bad"; null if either is null."""
    is_good_deal = col(estimate) >= col(price)
    return when(is_good_deal, "good").when(~is_good_deal, "bad")


def amount(estimate: str = "estimate", price: str = "price") -> Column:
    """Return the absolute error rounded down to whole dollars."""
    return floor(abs_error(estimate, price))
