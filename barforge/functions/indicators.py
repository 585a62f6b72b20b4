"""Per-bar metrics and Bollinger Bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barforge.functions.numbers import finite_or_null

BAND_LENGTH = 20
BAND_WIDTH = 2.0
# Prevents floating-point error from flipping threshold comparisons.
TOLERANCE = 1e-9


def series_key() -> Column:
    """Concatenate the symbol and ISO date with a hyphen, returning null if either is null."""
    return F.concat("symbol", F.lit("-"), F.col("trade_date").cast("string"))


def daily_range() -> Column:
    """Return the high price minus the low price."""
    return finite_or_null(F.col("high_price")) - finite_or_null(F.col("low_price"))


def daily_return_pct() -> Column:
    """Return the open-to-close percentage change, or null unless the open is positive."""
    open_price = finite_or_null(F.col("open_price"))
    close_price = finite_or_null(F.col("close_price"))
    return F.when(open_price > 0, (close_price - open_price) / open_price * 100)


def bollinger_bands(
    mean: Column, stddev: Column, width: float = BAND_WIDTH
) -> dict[str, Column]:
    """Return ``upper_band``, ``lower_band`` and ``percent_b``, the unclamped position of the close between them."""
    upper = mean + width * stddev
    lower = mean - width * stddev
    percent_b = F.try_divide(
        finite_or_null(F.col("close_price")) - lower, upper - lower
    )
    return {
        "upper_band": upper,
        "lower_band": lower,
        "percent_b": F.when(stddev > 0, percent_b),
    }


def band_side() -> Column:
    """Return 'above' or 'below' for a close outside its bands, otherwise null."""
    percent_b = F.col("percent_b")
    return F.when(percent_b > 1 + TOLERANCE, "above").when(
        percent_b < -TOLERANCE, "below"
    )
