"""Product segmentation on the inventory update stream, using either a fixed or an adaptive model."""

from dataclasses import dataclass, replace
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, floor, greatest, lit, unix_date
from pyspark.sql.types import ArrayType

from shelflake.functions.utc import to_utc_date
from shelflake.operators.keyed_table import KeyedTable
from shelflake.operators.ordering import get_first_per_group
from shelflake.plans import inventory
from shelflake.plans.inventory import CHANGE_ORDER
from shelflake.plans.segmentation import SegmentModel
from shelflake.plans.segments import PRODUCT_CONFIG
from shelflake.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, build_schema
from shelflake.sources.batches import BatchTable
from shelflake.sources.scratch import materialise_with_metrics
from shelflake.sources.tables import create_small_df
from shelflake.streaming.base import StreamJob


class SegmentAssignmentStream(StreamJob):
    """Upserts the latest segment of each updated product, using a saved model that the stream never modifies."""

    SCHEMA = build_schema(
        product_id=STRING,
        update_id=BIGINT,
        changed_at=TIMESTAMP,
        inventory_value=DOUBLE,
        cluster_label=STRING,
        distance=DOUBLE,
    )

    def __init__(self, spark: SparkSession, output: str, model_path: str):
        super().__init__(spark, output)
        self.model = SegmentModel.load(spark, model_path)
        self._segments = KeyedTable(
            spark, f"{output}/segments", self.SCHEMA, "product_id"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.model.assign(inventory.get_valid_updates(stream_df)).select(
            *self.SCHEMA.names
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._segments.upsert(batch_df, CHANGE_ORDER)

    def read(self) -> DataFrame:
        return self._segments.read()


@dataclass(frozen=True)
class _KMeansState:
    """K-means state after a step: the centroids, their decayed weights, and that step's product counts."""

    number: int
    day: date | None
    centres: np.ndarray
    weights: np.ndarray
    products: np.ndarray
    far_products: np.ndarray


class AdaptiveSegmentStream(StreamJob):
    """Updates the centroids of a saved model using streaming k-means with exponential decay.

    Each step moves a centroid towards the mean of the updated products assigned to it, while the weight
    of older data halves every `half_life_days`. A batch that spans more than `step_days`, for example
    after an outage, is processed in several steps. Three rules keep the cluster labels meaningful:
    updates are deduplicated to one per product per step, outliers more than `STRONGEST_PULL` standard
    deviations from their centroid are down-weighted as if they were at that distance (Huber weights),
    and centroid updates are scaled down to preserve the centroids' order by inventory value.

    The output table is the centroid history: one row per step and label, with the centroid in original
    units and its `drift` from the saved model in standard deviations. `far_products` counts how many of
    the step's `products` were down-weighted as outliers. Step 0 is the saved model.
    """

    STRONGEST_PULL = 4.0
    SCHEMA = build_schema(
        step_no=INT,
        through_day=DATE,
        cluster_label=STRING,
        products=BIGINT,
        far_products=BIGINT,
        weight=DOUBLE,
        **dict.fromkeys(PRODUCT_CONFIG.features, DOUBLE),
        drift=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model_path: str,
        half_life_days: float = 14,
        step_days: int = 7,
    ):
        super().__init__(spark, output)
        self.saved = SegmentModel.load(spark, model_path)
        self.half_life_days = half_life_days
        self.step_days = step_days
        self._trace = BatchTable(
            spark,
            f"{output}/trace",
            build_schema(self.SCHEMA, centre=ArrayType(DOUBLE)),
        )
        if not self._trace.batches():
            cluster_sizes = np.array(self.saved.members)
            self._store(
                [
                    _KMeansState(
                        0,
                        None,
                        self.saved.centres,
                        cluster_sizes.astype(float),
                        cluster_sizes,
                        0 * cluster_sizes,
                    )
                ],
                0,
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        updates_df = inventory.get_valid_updates(stream_df)
        return updates_df.select(
            "product_id",
            *CHANGE_ORDER,
            *PRODUCT_CONFIG.features,
            to_utc_date("arrived_at").alias("day"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id + 1 in self._trace.batches():
            return
        with_period_df = batch_df.withColumn(
            "period", floor(unix_date("day") / self.step_days)
        )
        latest_df = get_first_per_group(
            with_period_df,
            ["period", "product_id"],
            [desc(name) for name in CHANGE_ORDER],
        )
        updates_df, metrics = materialise_with_metrics(
            latest_df, periods="collect_set(period)"
        )

        states = [self._last_step()]
        for period in sorted(metrics["periods"]) or [None]:
            states.append(
                self._advance(
                    states[-1], updates_df.filter(col("period") == lit(period))
                )
            )
        self._store(states[1:], batch_id + 1)

    def read(self) -> DataFrame:
        return self._trace.read().select(*self.SCHEMA.names)

    def current_model(self) -> SegmentModel:
        """Return a model with the saved scaling and labels and the latest centroids, ready for scoring or saving."""
        return replace(self.saved, centres=self._last_step().centres)

    def _advance(self, prev_state: _KMeansState, updates_df: DataFrame) -> _KMeansState:
        scaling = self.saved.scaling
        assigned_df = scaling.apply(
            replace(self.saved, centres=prev_state.centres).assign(updates_df)
        )
        huber_weight = self.STRONGEST_PULL / greatest(
            "distance", lit(self.STRONGEST_PULL)
        )
        weighted_sum_exprs = (
            F.sum(huber_weight * col(feature_col)) for feature_col in scaling.axes
        )
        agg_exprs = [
            F.count("*"),
            count_if(huber_weight < 1),
            F.max("day"),
            F.sum(huber_weight),
            *weighted_sum_exprs,
        ]

        product_counts, outlier_counts = np.zeros((2, len(prev_state.centres)), int)
        residual_sums = np.zeros(prev_state.centres.shape)
        day = prev_state.day
        for cluster_id, count, outlier_count, max_day, weight_sum, *weighted_sums in (
            assigned_df.groupBy("cluster_id").agg(*agg_exprs).collect()
        ):
            product_counts[cluster_id], outlier_counts[cluster_id], day = (
                count,
                outlier_count,
                max(max_day, day or max_day),
            )
            residual_sums[cluster_id] = (
                weighted_sums - weight_sum * prev_state.centres[cluster_id]
            )

        elapsed_days = (day - prev_state.day).days if prev_state.day else 0
        weights = (
            prev_state.weights * 0.5 ** (elapsed_days / self.half_life_days)
            + product_counts
        )
        delta = residual_sums / np.maximum(weights, 1)[:, None]
        centroids = prev_state.centres + delta * _max_step_fraction(
            prev_state.centres, delta
        )
        return _KMeansState(
            prev_state.number + 1,
            day,
            centroids,
            weights,
            product_counts,
            outlier_counts,
        )

    def _last_step(self) -> _KMeansState:
        rows = self._trace.read(self._trace.batches()[-1:]).collect()
        latest_row = max(rows, key=lambda row: row.step_no)
        rows_by_label = {
            row.cluster_label: row for row in rows if row.step_no == latest_row.step_no
        }
        col_names = ("centre", "weight", "products", "far_products")
        col_values = (
            [rows_by_label[label][name] for label in self.saved.labels]
            for name in col_names
        )
        return _KMeansState(
            latest_row.step_no, latest_row.through_day, *map(np.array, col_values)
        )

    def _store(self, states: list[_KMeansState], batch_id: int) -> None:
        rows = [
            (
                state.number,
                state.day,
                label,
                int(state.products[cluster_id]),
                int(state.far_products[cluster_id]),
                float(state.weights[cluster_id]),
                *self.saved.scaling.in_original_units(
                    state.centres[cluster_id]
                ).tolist(),
                float(
                    np.linalg.norm(
                        state.centres[cluster_id] - self.saved.centres[cluster_id]
                    )
                ),
                state.centres[cluster_id].tolist(),
            )
            for state in states
            for cluster_id, label in enumerate(self.saved.labels)
        ]
        self._trace.write(
            create_small_df(self.spark, rows, self._trace.schema).coalesce(1), batch_id
        )


def _max_step_fraction(centroids: np.ndarray, delta: np.ndarray) -> float:
    """Return the largest fraction of `delta` that keeps at least half the inventory value gap between adjacent centroids."""
    gaps = np.diff(centroids[:, PRODUCT_CONFIG.rank_axis])
    shrinkage = -np.diff(delta[:, PRODUCT_CONFIG.rank_axis])
    return float(
        np.min(
            np.maximum(gaps[shrinkage > 0], 0) / 2 / shrinkage[shrinkage > 0], initial=1
        )
    )
