"""Distances between feature columns and cluster centres, built as SQL expressions for JVM code generation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_min, array_position, expr


def double_sql(value: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"double('{float(value)!r}')"


def centres_literal(centres: Iterable[Iterable[float]]) -> Column:
    """Return the cluster centres as an `array<array<double>>` literal."""
    return expr(f"array({', '.join(_array_sql(centre) for centre in centres)})")


def _array_sql(values: Iterable[float]) -> str:
    return f"array({', '.join(map(double_sql, values))})"


def _distance_sql(feature_cols: Sequence[str], centre_sql: str) -> str:
    squared_diffs = (
        f"pow(`{name}` - {centre_sql}[{i}], 2)" for i, name in enumerate(feature_cols)
    )
    return f"sqrt({' + '.join(squared_diffs)})"


def euclidean_distance(feature_cols: Sequence[str], centre_col: str) -> Column:
    """Return the Euclidean distance from `feature_cols` to the array column `centre_col`."""
    return expr(_distance_sql(feature_cols, centre_col))


def distances_to_centres(
    feature_cols: Sequence[str], centres_col: str, k: int
) -> Column:
    """Return an array of distances from `feature_cols` to each of the `k` centres in `centres_col`."""
    return expr(
        f"array({', '.join(_distance_sql(feature_cols, f'{centres_col}[{i}]') for i in range(k))})"
    )


def distances_to_fixed_centres(
    feature_cols: Sequence[str], centres: Iterable[Iterable[float]]
) -> Column:
    """Return an array of distances from `feature_cols` to each of the constant `centres`."""
    return expr(
        f"array({', '.join(_distance_sql(feature_cols, _array_sql(centre)) for centre in centres)})"
    )


def argmin_distance(distances: Column) -> Column:
    """Return the zero-based index of the minimum distance, breaking ties by lowest index."""
    return (array_position(distances, array_min(distances)) - 1).cast("int")
