"""Sum and round monetary amounts stored as doubles, with results independent of row order.

A plain sum of doubles accumulates order-dependent error that can reach whole cents over billions of rows. Each
amount is therefore split into whole cents and fixed-point *steps* of a cent. Both are integers, which doubles sum
exactly up to 2^53. This keeps the speed of primitive arithmetic, unlike a high-precision decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rint, signum, when

# Anything smaller than one step is treated as floating-point noise.
_STEPS_PER_CENT = 10_000_000
# Doubles this large have no fractional part to round, and converting them to cents could overflow.
_MAX_EXACT_INTEGER = 2.0**53


def round_to_cents(amount: Column) -> Column:
    """Round an amount to cents, rounding half away from zero."""
    tie_break = signum(amount) * (0.5 / _STEPS_PER_CENT)
    return when(
        F.abs(amount) < _MAX_EXACT_INTEGER, rint(amount * 100 + tie_break) / 100 + 0.0
    ).otherwise(amount)


def rounded_total(amount: str) -> Column:
    """Sum a column and round to cents, half away from zero. Return null if all amounts are null."""
    return expr(rounded_total_sql(amount))


def rounded_total_sql(amount: str) -> str:
    """Build the SQL expression for `rounded_total`."""
    cents = f"RINT({amount} * 100D)"
    subcent_steps = f"RINT(({amount} * 100D - {cents}) * {_STEPS_PER_CENT})"
    exact_total = (
        f"ROUND(SUM({cents}) + SUM({subcent_steps}) / {_STEPS_PER_CENT}) / 100"
    )
    return (
        f"IF(ABS({exact_total}) < {_MAX_EXACT_INTEGER}D, {exact_total}, SUM({amount}))"
    )
