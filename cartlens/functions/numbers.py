"""Null-aware arithmetic that safely handles empty groups and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.functions.columns import ColumnOrName, as_column

# Floating-point tolerance for comparing computed values with bin edges or bounds.
TOLERANCE = 1e-9


def double(value: float | None) -> Column:
    """Return a double literal, or a null of type double for `None`."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def double_sql(value: float) -> str:
    """Format a finite double as a SQL literal that round-trips exactly."""
    return f"{float(value)!r}D"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null if the denominator is 0."""
    return F.try_divide(numerator, denominator)


def percent(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `value` as a percentage of `total`, or null if `total` is 0."""
    return ratio(as_column(value) * 100.0, total)


def percent_where(condition: Column) -> Column:
    """Aggregate the percentage of rows matching the condition, ignoring rows where it is null."""
    return percent(F.count_if(condition), F.count(condition))


def clip(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp to the given bounds. Unlike `greatest` and `least`, this preserves nulls."""
    value = clipped = as_column(value)
    if high is not None:
        clipped = F.when(value > high, high).otherwise(clipped)
    if low is not None:
        clipped = F.when(value < low, low).otherwise(clipped)
    return clipped


def round_even(value: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even on the binary value, so 2.5 gives 2 and 1.015 gives 1.01."""
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale


def line_value(
    price: ColumnOrName, freight: ColumnOrName, null_as_zero: bool = False
) -> Column:
    """Return price plus freight. Null freight gives null unless `null_as_zero` is set."""
    freight = F.coalesce(freight, F.lit(0.0)) if null_as_zero else as_column(freight)
    return as_column(price) + freight
