"""Helpers for aliasing and combining column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, struct, when


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword name, for use in `select` or `agg`."""
    return [
        expr(f"{column} AS `{name}`") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true where at least one condition holds."""
    return reduce(operator.or_, conditions)


def none_of(conditions: Iterable[Column]) -> Column:
    """Return true where no condition holds. Unlike `~any_of`, Spark can split this directly into separate predicates."""
    return reduce(operator.and_, map(operator.invert, conditions))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first matching condition."""
    (first_label, first_condition), *remaining_cases = cases.items()
    case_expr = when(first_condition, first_label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating expensive expressions in downstream filters.

    Predicate pushdown inlines projected expressions into the filter, so a string would be parsed
    again for every reference. Spark cannot push these filters through a generator, so exploding
    a single-element array ensures that each expression is evaluated once.
    """
    parsed_df = rows.select(
        "*", explode(array(struct(*alias_columns(**columns)))).alias("_parsed")
    )
    output_columns = dict.fromkeys([*rows.columns, *columns])
    return parsed_df.selectExpr(
        *(
            f"_parsed.`{name}`" if name in columns else f"`{name}`"
            for name in output_columns
        )
    )
