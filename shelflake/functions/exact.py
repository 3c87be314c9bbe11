"""Order-independent sums and ratios rounded half to even.

Summing doubles accumulates floating-point error that depends on row order, so a mean on a rounding
tie (2.665) could round up in one run and down in the next. Integer-valued doubles add exactly up to
2**53, and their quotient never produces a false tie. An *exact sum* is therefore a struct that
accumulates a column as integer `cents` plus a remainder in integer `billionths`. This is several times
faster than decimals, cannot overflow, and supports retracting rows from a total. Extremely large
values are accumulated separately in `excess` so that other values do not lose precision. Any residual
beyond nine decimal places also goes there: nothing is discarded, and only `excess` can introduce error.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from shelflake.schemas import DOUBLE, build_schema

EXACT_SUM_SCHEMA = build_schema(cents=DOUBLE, billionths=DOUBLE, excess=DOUBLE)
_MAX_EXACT_MAGNITUDE = 1e11
# Upper bound on the relative error of representing a decimal as a double.
_FLOAT_TOLERANCE = 1e-15


def _sum_components(*components: str) -> Column:
    fields = (
        f"nvl(sum({expr}), 0) AS {name}"
        for name, expr in zip(EXACT_SUM_SCHEMA.names, components, strict=True)
    )
    return F.expr(f"struct({', '.join(fields)})")


def exact_sum(column: str, weight: str = "1") -> Column:
    """Aggregate a column into an exact sum, multiplying each row by the integer SQL expression `weight`."""
    cents = f"rint({column} * 100D)"
    billionths = f"rint(({column} - {cents} / 100) * 1e9)"
    residual = f"({column} - {cents} / 100 - {billionths} / 1e9)"
    is_in_range = f"greatest(abs({column}), abs({column} * ({weight}))) < {_MAX_EXACT_MAGNITUDE:e}"
    return _sum_components(
        f"if({is_in_range}, {cents} * ({weight}), 0)",
        f"if({is_in_range}, {billionths} * ({weight}), 0)",
        f"if({is_in_range}, if(abs({residual}) > {_FLOAT_TOLERANCE:e} * abs({column}), {residual}, 0), {column}) * ({weight})",
    )


def merge_exact_sums(column: str) -> Column:
    """Aggregate a column of partial exact sums into a single exact sum."""
    return _sum_components(*(f"{column}.{field}" for field in EXACT_SUM_SCHEMA.names))


def running_exact_sum(column: str, window: WindowSpec) -> Column:
    """Sum an exact-sum column over a window, returning an exact sum."""
    return struct(
        *(
            F.sum(f"{column}.{field}").over(window).alias(field)
            for field in EXACT_SUM_SCHEMA.names
        )
    )


def _to_cents_sql(column: str) -> str:
    return f"({column}.cents + {column}.billionths / 1e7 + {column}.excess * 100)"


def exact_sum_to_double(column: str) -> Column:
    """Convert an exact-sum column to a double."""
    return F.expr(f"{_to_cents_sql(column)} / 100")


def exact_mean(column: str, count: str) -> Column:
    """Divide an exact-sum column by the integer SQL expression `count`, unrounded; null if `count` is zero."""
    return F.expr(f"try_divide({_to_cents_sql(column)}, 100D * {count})")


def divide_and_round_to_cents(column: str, denominator: str) -> Column:
    """Divide an exact-sum column by an integer SQL expression and round half to even to the nearest cent."""
    return _divide_half_even(_to_cents_sql(column), denominator, places=2)


def rounded_ratio(numerator: str, denominator: str, places: int = 2) -> Column:
    """Return the ratio of two integer SQL expressions, rounded half to even, or null if it is undefined."""
    return _divide_half_even(f"({numerator}) * {10**places}D", denominator, places)


def _divide_half_even(scaled_numerator: str, denominator: str, places: int) -> Column:
    # A tiny negative ratio rounds to -0.0; adding 0 normalises it to 0.0.
    return F.expr(
        f"rint(try_divide({scaled_numerator}, {denominator})) / {10**places} + 0"
    )
