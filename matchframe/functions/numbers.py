"""Column expressions for ratios, rolling means, exact rounding and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    format_string,
    lit,
    shiftleft,
    shiftright,
    try_divide,
    when,
)

# A packed aggregate stores its count in the low bits, which limits it to 1,023 values.
_COUNT_BITS = 10


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def packed_sum_count(value: Column) -> Column:
    """Aggregate the sum and count of up to 1,023 non-null integers into one bit-packed long.

    A sliding window re-aggregates its entire frame for every row, and this single sum costs half
    as much as a separate average and count.
    """
    packed = shiftleft(value.cast("bigint"), _COUNT_BITS).bitwiseOR(1)
    return F.sum(coalesce(packed, lit(0)))


def unpack_count(col_name: str) -> Column:
    """Extract the count from a :func:`packed_sum_count` column."""
    return expr(f"{col_name} & {2**_COUNT_BITS - 1}")


def unpack_sum(col_name: str) -> Column:
    """Extract the sum from a :func:`packed_sum_count` column."""
    return shiftright(col_name, _COUNT_BITS)


def unpack_mean(col_name: str, min_count: int) -> Column:
    """Return the mean of a :func:`packed_sum_count` column, or null below ``min_count`` values."""
    count = unpack_count(col_name)
    return when(count >= min_count, unpack_sum(col_name) / count)


def rounded_percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total``, rounded half up to two decimals.

    Integer arithmetic rounds the exact ratio; floating-point error could round a tie the wrong way.
    """
    basis_points = call_function("div", count * 20_000 + total, total * 2)
    return basis_points / 100.0


def format_fixed_point(value: Column, scale: int) -> Column:
    """Format ``value`` with ``scale`` decimals, rounding ties away from zero; zero is unsigned."""
    return value.cast(f"decimal(20, {scale})").cast("string")


def season_label(year: Column) -> Column:
    """Format a year and the next as a two-digit season label, such as ``09/10`` for 2009."""
    return format_string("%02d/%02d", year % 100, (year + 1) % 100)
