"""Exact decimal arithmetic for energy and temperature values.

Values remain decimals until final output, so sums, comparisons and rounding ties are deterministic
regardless of row order or partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Precision is high enough for any total, but low enough that Spark preserves scale in products and quotients.
TOTAL_TYPE = "decimal(24,6)"


def total(amount: Column | str) -> Column:
    """Return the exact sum of a decimal column."""
    return F.sum(amount).cast(TOTAL_TYPE)


def round_amount(amount: Column | str) -> Column:
    """Round an amount to three decimal places for reporting, using half-even rounding."""
    return F.bround(amount, 3).cast("decimal(18,3)")


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount or count with 0."""
    return F.coalesce(amount, F.lit(0))


def safe_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), F.lit(divisor).cast("double"))


def sorted_median(values: Column) -> Column:
    """Return the exact median of a sorted, non-empty decimal array."""
    size = F.size(values)
    return (values[((size - 1) / 2).cast("int")] + values[(size / 2).cast("int")]) / 2


def format_decimal(amount: Column) -> Column:
    """Format a number with up to three decimal places and no trailing zeros, e.g. 30.24, 0.5, 120."""
    return F.rtrim(
        F.rtrim(amount.cast("decimal(21,3)").cast("string"), F.lit("0")), F.lit(".")
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Use as the last step before output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
