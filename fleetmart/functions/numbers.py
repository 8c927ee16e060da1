"""Parsing, rounding and comparing numbers so that results don't depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    floor,
    lit,
    log1p,
    nullif,
    raise_error,
    rint,
    signum,
    when,
)

# A decimal number with an optional sign and exponent.
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_COMPARED_DECIMALS = 9
_BINS_PER_E_FOLD = 1024


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, null for null. Supports Parquet predicate pushdown."""
    return (value > float("-inf")) & (value < float("inf"))


def round_for_comparison(value: Column) -> Column:
    """Round a computed double to remove floating-point error that varies with summation order."""
    return F.round(value, _COMPARED_DECIMALS)


def deterministic_mean(percent: Column) -> Column:
    """Average percentages to 9 decimals, using an exact sum that is independent of row order."""
    scale = 10**_COMPARED_DECIMALS
    scaled_value = rint(percent * scale).cast("bigint").cast("decimal(12,0)")
    return F.sum(scaled_value).cast("double") / F.count(percent) / scale


def round_half_away(value: Column, decimals: int) -> Column:
    """Round a computed double half away from zero, tolerating floating-point error."""
    return F.round(round_for_comparison(value), decimals)


def percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total``, rounded half up to 2 decimals, or null if ``total`` is 0."""
    return call_function("div", count * 20000 + total, nullif(total, lit(0)) * 2) / 100


def round_to_two_decimals(value: Column, precision: int) -> Column:
    """Round to ``decimal(precision, 2)``, raising an error on overflow or non-finite values."""
    dtype = f"decimal({precision},2)"
    error_message = concat(
        lit("value "), value.cast("string"), lit(f" does not fit {dtype}")
    )
    return when(
        value.isNotNull(), coalesce(value.try_cast(dtype), raise_error(error_message))
    )


def byte_count(text: Column) -> Column:
    """Parse a logged response size as a bigint; malformed or overflowing values become 0."""
    # The range check filters out extreme exponents before the decimal cast.
    is_parseable = text.rlike(rf"\A *{NUMBER_PATTERN} *\z") & (
        F.abs(text.try_cast("double")).between(0.1, 1e19)
    )
    num_bytes = when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint")).when(
        is_parseable, text.try_cast("decimal(38,0)").try_cast("bigint")
    )
    return coalesce(num_bytes, lit(0))


def magnitude_bin(value: Column) -> Column:
    """Return an order-preserving log-scale bin about 0.1% wide; under 5,000 bins cover 0 to 100."""
    return floor(signum(value) * log1p(F.abs(value.cast("double"))) * _BINS_PER_E_FOLD)
