"""Feature standardisation and the weighted points used as clustering input."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, shiftrightunsigned, xxhash64

from shelflake.functions.columns import alias_columns
from shelflake.functions.geometry import double_sql
from shelflake.operators.joins import LookupTable
from shelflake.sources.scratch import materialise_with_metrics


def get_scaled_column_names(features: Sequence[str]) -> list[str]:
    """Return the standardised column name for each feature."""
    return [f"z_{feature}" for feature in features]


def _statistics(features: Sequence[str]) -> list:
    """Build aggregates for the means and population standard deviations (exactly 0 for constant features)."""
    mean_exprs = (f"avg(`{name}`)" for name in features)
    stddev_exprs = (
        f"if(min(`{name}`) = max(`{name}`), 0, stddev_pop(`{name}`))"
        for name in features
    )
    return alias_columns(
        means=f"array({', '.join(mean_exprs)})",
        deviations=f"array({', '.join(stddev_exprs)})",
    )


def _standardised_sql(feature: str, mean: str, deviation: str) -> str:
    return f"if({deviation} = 0, 0D, (`{feature}` - {mean}) / {deviation}) AS `z_{feature}`"


@dataclass(frozen=True)
class Scaling:
    """A z-score scaler that holds the mean and population standard deviation of each feature."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> "Scaling":
        """Compute the statistics of all features in one pass."""
        return cls.fit_and_count(rows, features)[0]

    @classmethod
    def fit_and_count(
        cls, rows: DataFrame, features: Sequence[str]
    ) -> tuple["Scaling", int]:
        """Fit the scaler and count rows in one pass. Nulls are included in the count but not in the statistics."""
        *statistics, row_count = rows.agg(*_statistics(features), count("*")).first()
        means, deviations = (
            tuple(value or 0.0 for value in values) for values in statistics
        )
        return cls(tuple(features), means, deviations), row_count

    @property
    def axes(self) -> list[str]:
        """The names of the columns that `apply` adds."""
        return get_scaled_column_names(self.features)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add a `z_<feature>` column for each feature. Constant features are scaled to 0."""
        scaled_exprs = map(
            _standardised_sql,
            self.features,
            map(double_sql, self.means),
            map(double_sql, self.deviations),
        )
        return rows.selectExpr("*", *scaled_exprs)

    def in_original_units(self, standardised: np.ndarray) -> np.ndarray:
        """Inverse-transform standardised points, such as cluster centres."""
        return standardised * np.array(self.deviations) + np.array(self.means)


class GroupScaler:
    """Like `Scaling`, but with per-group means and standard deviations kept in a lookup table."""

    def __init__(self, rows: DataFrame, key: str, features: Sequence[str]):
        self.features = tuple(features)
        self.axes = get_scaled_column_names(features)
        self._fitted_on = rows
        self._statistics = LookupTable(
            rows.groupBy(key).agg(*_statistics(features)), [key]
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add a `z_<feature>` column for each feature."""
        scaled_exprs = [
            _standardised_sql(name, f"means[{i}]", f"deviations[{i}]")
            for i, name in enumerate(self.features)
        ]
        with_stats_df = self._statistics.join(rows, skewed_like=self._fitted_on)
        return with_stats_df.selectExpr("*", *scaled_exprs).drop("means", "deviations")


@dataclass(frozen=True)
class Points:
    """A materialised DataFrame of distinct standardised points.

    `weight` is the number of input rows at each point, so even a very frequent value takes only one row.
    `draw` is a number in [0, 1) hashed from the raw features. Sampling on it is deterministic: it
    depends only on the data, not on partitioning, row order or task retries.
    """

    frame: DataFrame
    axes: list[str]
    rows: int
    distinct: int

    @classmethod
    def of(
        cls, rows: DataFrame, scaler: Scaling | GroupScaler, carry: Sequence[str] = ()
    ) -> "Points":
        """Deduplicate rows into weighted points, grouping by the features and the `carry` columns."""
        weighted_df = rows.groupBy(*carry, *scaler.features).agg(
            count("*").alias("weight")
        )
        uniform_hash = (
            shiftrightunsigned(xxhash64(*scaler.features, *carry), 11) / 2**53
        )
        points_df = scaler.apply(weighted_df).select(
            *carry, *scaler.axes, "weight", uniform_hash.alias("draw")
        )
        materialised_df, metrics = materialise_with_metrics(
            points_df, rows="nvl(sum(weight), 0)", points="count(*)"
        )
        return cls(materialised_df, scaler.axes, metrics["rows"], metrics["points"])
