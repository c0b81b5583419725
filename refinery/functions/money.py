"""Column expressions for money.

Amounts arrive as DOUBLE. Sums and means are computed exactly on decimals
and rounded half-up to cents only after aggregating, then returned as
DOUBLE. Summing doubles would make totals depend on the order rows reach an
aggregate, which differs between runs and cluster layouts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact form of an amount: six decimal places hold every sub-cent value the
# feeds carry, and 38 digits leave room for any realistic grand total.
EXACT_AMOUNT = "decimal(38,6)"

# Amounts from here on have no cents as doubles. They are added up as doubles
# beside the exact sum, which they could otherwise drive out of its range.
HUGE_AMOUNT = 1e16

# Totals below this leave room for the mean's integer arithmetic.
_LARGEST_EXACT_TOTAL = 1e25

_POSITIVE_INFINITY = float("inf")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_finite(col: Column | str) -> Column:
    """TRUE when the double is a number other than NaN and +/-Infinity."""
    c = _c(col)
    return (c > F.lit(-_POSITIVE_INFINITY)) & (c < F.lit(_POSITIVE_INFINITY))


def is_valid_amount(col: Column | str) -> Column:
    """TRUE when the amount is strictly positive and finite; NULL when NULL.

    Spark orders NaN above every number, so ``amount < +Infinity`` removes
    NaN and +Infinity in one range test that the Parquet reader can use.
    """
    c = _c(col)
    return (c > F.lit(0.0)) & (c < F.lit(_POSITIVE_INFINITY))


def exact(col: Column | str) -> Column:
    """The amount as an exact decimal; non-finite values become NULL."""
    c = _c(col)
    return F.when(is_finite(c), c.cast(EXACT_AMOUNT))


def exact_sum(col: Column | str) -> Column:
    """Aggregate: exact decimal sum of an amount column, without huge amounts (see ``huge_sum``)."""
    c = _c(col)
    return F.sum(F.when(F.abs(c) < HUGE_AMOUNT, exact(c)))


def huge_sum(col: Column | str) -> Column:
    """Aggregate: sum of the finite amounts too large for cents, as DOUBLE; NULL without any."""
    c = _c(col)
    return F.sum(F.when(is_finite(c) & (F.abs(c) >= HUGE_AMOUNT), c))


def round_cents(dec: Column) -> Column:
    """Round an exact decimal half-up (away from zero) to cents, as DOUBLE."""
    return F.round(dec, 2).cast("double")


def rounded_total(col: Column | str) -> Column:
    """Aggregate: sum of all finite amounts rounded half-up to cents, as DOUBLE."""
    return total_of(round_cents(exact_sum(col)), huge_sum(col))


def total_of(rounded: Column, huge: Column) -> Column:
    """A rounded exact total and a total of huge amounts together; NULL if both are."""
    return F.when(huge.isNull(), rounded).otherwise(huge + F.coalesce(rounded, F.lit(0.0)))


def rounded_mean(total: Column, rows: Column) -> Column:
    """Exact mean ``total / rows`` rounded half-up to cents, as DOUBLE.

    ``total`` is an exact decimal with six places and ``rows`` a count. The
    rounding is done in integer arithmetic on micro-units,
    ``floor((2|U| + 10^4 n) / (2 * 10^4 n))`` cents, so no intermediate
    decimal rounding can tip a value that lies just below a half cent.
    NULL when there are no rows.
    """
    micros = (total * F.lit(1_000_000)).cast("decimal(38,0)")
    n = rows.cast("decimal(20,0)")
    numerator = F.abs(micros) * F.lit(2) + n * F.lit(10_000)
    denominator = n * F.lit(20_000)
    # Subtracting the remainder first makes the decimal division exact, so
    # its result scale cannot round a quotient up across an integer.
    cents = (numerator - F.pmod(numerator, denominator)) / denominator
    signed = F.when(micros < 0, -cents).otherwise(cents)
    return F.when(rows > 0, signed.cast("double") / F.lit(100.0))


def rounded_average(col: Column | str) -> Column:
    """Aggregate: mean of the finite amounts, rounded half-up to cents.

    Exact unless there are huge amounts or the total leaves no room for it.
    """
    c = _c(col)
    total, huge, rows = exact_sum(c), huge_sum(c), F.count_if(is_finite(c))
    in_range = huge.isNull() & (F.abs(total.cast("double")) < _LARGEST_EXACT_TOTAL)
    as_double = (F.coalesce(total.cast("double"), F.lit(0.0)) + F.coalesce(huge, F.lit(0.0))) / F.nullif(rows, F.lit(0))
    return F.when(in_range, rounded_mean(total, rows)).otherwise(as_double)
