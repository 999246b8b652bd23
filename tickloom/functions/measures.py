"""Arithmetic on prices and other measures, with missing values always represented as null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    expr,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

RELATIVE_TOLERANCE = 1e-9


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, since Spark sorts NaN above all numbers."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def exceeds(value: Column, bound: Column) -> Column:
    """Check if ``value`` exceeds ``bound`` beyond the relative tolerance; null if either is null.

    Floating-point error can make two means of a constant price differ; that is not a trend.
    """
    return value - bound > RELATIVE_TOLERANCE * greatest(F.abs(value), F.abs(bound))


def relative_change(new: Column, old: Column) -> Column:
    """Return ``(new - old) / old``, or null if either is null or ``old`` is 0."""
    return try_divide(new - old, old)


def candle_range() -> Column:
    """Return a candle's high-low range as a fraction of its open, or null if the open is 0."""
    return expr("try_divide(high - low, open)")


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``, treating null as 0."""
    return greatest(least(coalesce(value, lit(0.0)), lit(limit)), lit(-limit))


def has_multiple_values(col_name: str) -> Column:
    """Return an aggregate that checks whether a column has more than one distinct value."""
    return expr(f"min({col_name}) < max({col_name})")


def correlation(x_col: str, y_col: str) -> Column:
    """Aggregate two non-null columns to their Pearson correlation; null if either is constant."""
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    return when(
        has_multiple_values(x_col) & has_multiple_values(y_col),
        try_divide(covar_pop(x_col, y_col), stddev_product),
    )
