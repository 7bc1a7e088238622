"""Numeric expressions for prices. Missing values are always null, never NaN or infinity."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    expm1,
    expr,
    get,
    lit,
    log1p,
    shiftright,
    signum,
    sort_array,
    try_divide,
    when,
)

# Differences up to this size are treated as floating-point error.
TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return when(F.abs(value) < math.inf, value)


def signed_log(value: Column) -> Column:
    """Apply a signed log1p transform, which dampens spikes and handles zero and negative prices."""
    return signum(value) * log1p(F.abs(value))


def signed_exp(value: Column) -> Column:
    """Invert the `signed_log` transform."""
    return signum(value) * expm1(F.abs(value))


def exceeds(value: Column, threshold: Column, tolerance: float = TOLERANCE) -> Column:
    """Check if `value` exceeds `threshold` by more than `tolerance`; false if either is null."""
    return coalesce(value - threshold > tolerance, lit(False))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def pieces(size: Column, chunk_size: int) -> Column:
    """Return the number of chunks needed: `size` divided by `chunk_size`, rounded up."""
    return integer_divide(size + (chunk_size - 1), chunk_size).cast("int")


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 if the divisor is zero or either operand is null."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def row_sum(values: Iterable[Column]) -> Column:
    """Return the row-wise sum, or null if any value is null."""
    return reduce(operator.add, values)


def row_median(values: Sequence[Column]) -> Column:
    """Return the row-wise median of the non-null values, or null if there are none."""
    # Sort in descending order to put nulls last.
    sorted_values = sort_array(array(*values), asc=False)
    n_non_null = row_sum(value.isNotNull().cast("int") for value in values)
    upper = get(sorted_values, shiftright(n_non_null - 1, 1))
    lower = get(sorted_values, shiftright(n_non_null, 1))
    return (lower + upper) / 2


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(operator.and_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all of the named columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
