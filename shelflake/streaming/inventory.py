"""Streaming jobs that process inventory updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from shelflake.functions.columns import alias_columns
from shelflake.functions.utc import gap_exceeds_hours, to_utc_date, truncate_to_utc_hour
from shelflake.jobs.inventory_store import CategoryKpis, InventoryStore
from shelflake.operators.joins import LookupTable
from shelflake.operators.keyed_table import KeyedTable
from shelflake.plans import alerts, inventory
from shelflake.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP, build_schema
from shelflake.session import setting
from shelflake.sources.batches import BatchTable, SnapshotTable
from shelflake.sources.scratch import materialise
from shelflake.streaming.base import StreamJob


class CategoryKpiStream(StreamJob):
    """Merges updates into a silver table and refreshes its category KPIs after each micro-batch.

    `silver` is the initial snapshot. It is not read if the output table already exists.
    """

    def __init__(self, spark: SparkSession, output: str, silver: DataFrame):
        super().__init__(spark, output)
        self.store = InventoryStore(spark, f"{output}/inventory")
        self._kpis = CategoryKpis(self.store, f"{output}/category_kpi")
        # Use the flat layout, since a backlog or a high-volume stream updates products in every bucket.
        self.store.create(silver, flat=True)
        self._kpis.refresh()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_df)
        self._kpis.refresh()

    def read(self) -> DataFrame:
        return self._kpis.read()


class LowStockAlertStream(StreamJob):
    """Maintains one alert per continuous period of low stock.

    A late-arriving update can split, shift or cancel any later period, so the stock history is retained.
    Each micro-batch recomputes a product's alerts only from its earliest update in that batch onwards.
    The only state needed from before that point is the alert that was open at the time.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        # Add a date column for data skipping: Parquet scans cannot skip old files on Spark's default timestamp type.
        self._history = BatchTable(
            spark,
            f"{output}/history",
            build_schema(alerts.STOCK_HISTORY_SCHEMA, day=DATE),
        )
        self._alerts = KeyedTable(
            spark,
            f"{output}/alerts",
            alerts.ALERTS_SCHEMA,
            "update_id",
            bucket_by="product_id",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return inventory.get_valid_updates(stream_df).select(
            *alerts.STOCK_HISTORY_SCHEMA.names, to_utc_date("changed_at").alias("day")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in self._history.batches():
            self._history.write(batch_df, batch_id)
        updates_df = self._history.read([batch_id])
        if batch_id == 0:
            self._alerts.create(alerts.low_stock_alerts(updates_df))
        else:
            self._revise(updates_df)

    def _revise(self, updates_df: DataFrame) -> None:
        updated_products = LookupTable(
            updates_df.groupBy("product_id").agg(F.min("changed_at").alias("since")),
            ["product_id"],
        )
        if updated_products.is_empty:
            return
        (min_day,) = updates_df.agg(F.min("day")).first()
        recent_history_df = updated_products.join(
            self._history.read().filter(col("day") >= min_day), "inner"
        )
        candidate_alerts_df = self._alerts.read(
            buckets=self._alerts.buckets_of(updated_products.rows)
        )
        affected_alerts_df = materialise(
            updated_products.join(candidate_alerts_df, "inner").filter(
                "cleared_at IS NULL OR cleared_at >= since"
            )
        )
        prior_open_alerts_df = affected_alerts_df.filter(
            "raised_at < since"
        ).withColumnRenamed("raised_at", "changed_at")
        history_df = recent_history_df.filter("changed_at >= since").unionByName(
            prior_open_alerts_df, allowMissingColumns=True
        )
        self._alerts.replace(affected_alerts_df, alerts.low_stock_alerts(history_df))

    def read(self) -> DataFrame:
        return self._alerts.read()


class QualityMonitorStream(StreamJob):
    """Counts missing values, invalid updates and late-arriving updates per hour of arrival.

    The streaming state is only one row per hour, so no watermark is needed and late rows are never dropped.
    """

    LATE_AFTER_HOURS = 24
    STATE_STORES = 2
    SCHEMA = build_schema(
        hour_start=TIMESTAMP,
        updates=BIGINT,
        missing_cells=BIGINT,
        invalid_updates=BIGINT,
        late_updates=BIGINT,
        invalid_pct=DOUBLE,
    )
    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._audit = SnapshotTable(spark, f"{output}/hourly", self.SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            inventory.validate_updates(stream_df)
            .groupBy(truncate_to_utc_hour("arrived_at").alias("hour_start"))
            .agg(
                *alias_columns(
                    updates="count(*)",
                    missing_cells=F.sum(inventory.missing_cells()),
                    invalid_updates="count(reason)",
                    late_updates=count_if(
                        gap_exceeds_hours(
                            "arrived_at", "changed_at", self.LATE_AFTER_HOURS
                        )
                    ),
                    invalid_pct="100D * count(reason) / count(*)",
                )
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write replayed batches too, because Spark commits the streaming state only if the batch is consumed.
        self._audit.write(batch_df, self._audit.version() + 1)

    def read(self) -> DataFrame:
        return self._audit.read()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Each micro-batch commits one state store per shuffle partition, and that count is fixed when the query starts.
        with setting(
            stream_df.sparkSession, "spark.sql.shuffle.partitions", self.STATE_STORES
        ):
            return super().start(stream_df, trigger_interval)
