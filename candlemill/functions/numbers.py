"""Arithmetic on prices. Undefined results are null, whether or not the session runs in ANSI mode."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXACT = "decimal(38,18)"

# Rounding in double precision is safe when the amount in cents is below _MAX_SAFE_CENTS and within
# _NEAR_TIE_THRESHOLD of an integer: floating-point error is then far smaller than the distance to a half-cent tie.
_MAX_SAFE_CENTS = 1e11
_NEAR_TIE_THRESHOLD = 0.499


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, _to_column(value))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def is_positive(value: Column | str) -> Column:
    """Return whether the value is finite and positive, using comparisons that allow Parquet predicate pushdown."""
    value = _to_column(value)
    return (value > 0) & (value < math.inf)


def pct_change(value: Column | str, base: Column | str) -> Column:
    """Return the percentage change from ``base`` to ``value``."""
    return F.try_divide(_to_column(value) - _to_column(base), base) * 100


def _round_estimate(estimate: Column, exact: Column) -> Column:
    """Round ``estimate`` to cents in floating point, falling back to ``exact`` if near a tie, too large or null."""
    cents = estimate * 100
    rounded_cents = F.rint(cents)
    is_safe_to_round = (F.abs(cents - rounded_cents) < _NEAR_TIE_THRESHOLD) & (
        F.abs(cents) < _MAX_SAFE_CENTS
    )
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(is_safe_to_round, rounded_cents / 100 + 0.0).otherwise(
        F.round(exact, 2)
    )


def round_cents(value: Column) -> Column:
    """Round the value's decimal representation to two places, with ties rounded away from zero.

    Equivalent to ``F.round(value, 2)``, which converts every value to a string and back and takes four times as long.
    """
    return _round_estimate(value, value)


def rounded_pct(value: Column | str, base: Column | str) -> Column:
    """Return the percentage change from ``base`` to ``value``, rounded to two decimal places."""
    return round_cents(pct_change(value, base))


def rounded_mean(estimate: str, array_col: str) -> Column:
    """Return the mean of a null-free array column, rounded to two places as if summed in decimal arithmetic.

    Decimal addition is slow, so it is used only where error in ``estimate``, the double-precision mean, could
    change the result: near a half-cent tie, or when negative values may cause catastrophic cancellation.
    """
    add_sql = f"(total, item) -> try_cast(try_add(total, try_cast(item AS {_EXACT})) AS {_EXACT})"
    sum_sql = f"aggregate({array_col}, cast(0 AS {_EXACT}), {add_sql})"
    exact = F.expr(
        f"coalesce(try_divide(double({sum_sql}), size({array_col})), {estimate})"
    )
    return _round_estimate(
        F.expr(f"if(array_min({array_col}) >= 0, {estimate}, NULL)"), exact
    )


def to_cents(value: Column | str) -> Column:
    """Convert a value with two decimal places to whole cents, so sums are exact regardless of order."""
    return F.rint(_to_column(value) * 100)


def has_variation(value: Column | str) -> Column:
    """Return whether a group's values differ. Unlike a variance check, this is unaffected by rounding error."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns within a group, or null if either is constant."""
    return F.when(
        has_variation(x) & has_variation(y),
        F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))),
    )
