"""Exact arithmetic on quantities and monetary amounts.

Floating-point sums depend on row order, so identical tables could fail to match. All values are
therefore summed as decimals and rounded once, after aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

AMOUNT_TYPE = DecimalType(28, 6)
AMOUNT_SUM_TYPE = DecimalType(38, 6)


def cast_amount(value: Column, data_type: DataType) -> Column:
    """Cast a number to a decimal with scale 6. NaN, infinities and floats of 10^22 or more become null."""
    if not isinstance(data_type, DecimalType):
        return value.try_cast(AMOUNT_TYPE)
    return (
        value if data_type.scale == AMOUNT_TYPE.scale else value.cast(AMOUNT_SUM_TYPE)
    )


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def round_half_up(value: Column | str, scale: int = 2) -> Column:
    """Round to ``scale`` decimal places with ties away from zero, preserving nulls."""
    return F.round(value, scale).cast(DecimalType(38, scale))


def total(value: Column | str) -> Column:
    """Return the aggregate sum rounded to two decimal places, or 0 if there are no non-null values."""
    return round_half_up(zero_if_null(F.sum(value)))


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if ``denominator`` is 0. Decimal division would keep only six places."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
