"""Click-through rates and the text forms the serving side uses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the six-decimal rate the publishing job prints: no digit before the
# point below 1, rounded half to even on the double's exact binary value.
SIX_DECIMALS_PATTERN = ".000000"


def click_through_rate(clicks: Column, shows: Column) -> Column:
    """clicks / shows as a double; null when shows is 0 or either side is null."""
    return F.try_divide(clicks.cast("double"), shows.cast("double"))


def float_rate(clicks: Column, shows: Column) -> Column:
    """The rate rounded to a 32-bit float, as the key-value store keeps it."""
    return click_through_rate(clicks, shows).cast("float")


def is_servable(rate32: Column) -> Column:
    """A 32-bit rate worth storing: not null, not 0, not NaN and not infinite."""
    return (
        rate32.isNotNull()
        & (rate32 != F.lit(0.0).cast("float"))
        & ~F.isnan(rate32)
        & (F.abs(rate32) != F.lit(float("inf")).cast("float"))
    )


def float_text(rate32: Column) -> Column:
    """Shortest decimal text of a 32-bit float: 0.33333334, 1.0, 1.0E-4."""
    return rate32.cast("string")


def six_decimals(rate: Column) -> Column:
    """The rate with exactly six decimals and no leading zero: .333333, 1.000000."""
    return F.call_function("format_number", rate, F.lit(SIX_DECIMALS_PATTERN))
