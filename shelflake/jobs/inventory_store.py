"""The silver inventory table that updates are merged into, and the KPI tables maintained incrementally from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelflake.concurrency import run_concurrently
from shelflake.functions.columns import alias_columns
from shelflake.functions.exact import exact_sum_to_double
from shelflake.operators.keyed_table import KeyedTable
from shelflake.plans import inventory, kpi_tables
from shelflake.plans.inventory import CHANGE_ORDER
from shelflake.plans.kpi_tables import SCORE_COLUMN
from shelflake.schemas import (
    BIGINT,
    CURRENT_INVENTORY,
    DOUBLE,
    INVENTORY_UPDATES_SCHEMA,
    STRING,
    build_schema,
)
from shelflake.sources.batches import BatchTable, SnapshotTable
from shelflake.sources.scratch import materialise_with_metrics


class InventoryStore:
    """Silver inventory table with idempotent upserts. The result is independent of how updates are batched or replayed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = KeyedTable(spark, f"{path}/rows", CURRENT_INVENTORY, "product_id")
        self._quarantine = BatchTable(
            spark,
            f"{path}/quarantine",
            build_schema(INVENTORY_UPDATES_SCHEMA, reason=STRING),
        )

    def create(self, silver_df: DataFrame, flat: bool = False) -> None:
        """Write the initial silver rows unless the table already exists. `flat` suits large batches; see `KeyedTable`."""
        null_change_columns = {
            name: lit(None).cast(CURRENT_INVENTORY[name].dataType)
            for name in CHANGE_ORDER
        }
        self.table.create(silver_df.withColumns(null_change_columns), flat)

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of raw updates and quarantine each invalid update once."""
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(
                inventory.get_valid_updates(updates), CHANGE_ORDER
            ),
            lambda: self._set_aside(
                inventory.validate_updates(updates).filter("reason IS NOT NULL")
            ),
        )

    def _set_aside(self, invalid_df: DataFrame) -> None:
        """Quarantine new invalid updates. IDs follow arrival order, so the ID range filter skips most quarantine files."""
        if self._quarantine.batches():
            invalid_df, id_range = materialise_with_metrics(
                invalid_df, least="min(update_id)", greatest="max(update_id)"
            )
            existing_df = self._quarantine.read().filter(
                col("update_id").between(id_range["least"], id_range["greatest"])
            )
            invalid_df = invalid_df.join(existing_df, "update_id", "anti")
        self._quarantine.append(invalid_df)

    def read(self) -> DataFrame:
        """Return the current rows; `update_id` and `changed_at` are null for rows that were never updated."""
        return self.table.read()

    def quarantined(self) -> DataFrame:
        """Return the invalid updates, each with its rejection `reason`."""
        return self._quarantine.read().drop("batch")


class IncrementalTotals:
    """A subset of the additive KPI totals per key, maintained incrementally from a store's changed rows."""

    def __init__(
        self, store: InventoryStore, path: str, key: str, totals: Sequence[str]
    ):
        self._table = store.table
        self._snapshot = SnapshotTable(
            store.spark, path, kpi_tables.build_totals_schema(key, totals)
        )
        self._key = key
        self._totals = totals

    def as_of(self, version: int) -> DataFrame:
        """Update the stored totals to the given store version, if they are behind it, and return them."""
        snapshot_version = self._snapshot.version()
        if snapshot_version < version:
            changes = self._table.changes(after=snapshot_version, through=version)
            totals = kpi_tables.totals(changes, [self._key], self._totals, sign="sign")
            if snapshot_version >= 0:
                totals = kpi_tables.merge_totals(
                    self._snapshot.read(), totals, [self._key]
                )
            self._snapshot.write(totals, version)
        return self._snapshot.read()


class SupplierScores:
    """Persisted KPIs and reliability score for every supplier in a store, alongside its initial score.

    Totals are refreshed incrementally. Scores are recomputed for all suppliers, because a new
    minimum or maximum from one supplier affects every score.
    """

    SCHEMA = build_schema(
        supplier_name=STRING,
        total_products=BIGINT,
        total_sales_volume=BIGINT,
        avg_turnover_rate=DOUBLE,
        low_stock_pct=DOUBLE,
        supply_reliability_score=DOUBLE,
    )

    def __init__(self, store: InventoryStore, path: str):
        self._store = store
        self._totals = IncrementalTotals(
            store, f"{path}/totals", "supplier_name", kpi_tables.SCORE_TOTALS
        )
        self._initial = SnapshotTable(store.spark, f"{path}/initial", self.SCHEMA)
        self._current = SnapshotTable(store.spark, f"{path}/current", self.SCHEMA)

    def refresh(self) -> None:
        """Update the scores to the latest store version. The first call also writes the initial snapshot."""
        self._publish(self._initial, 0)
        if (version := self._store.table.version()) > 0:
            self._publish(self._current, version)

    def _publish(self, snapshot: SnapshotTable, version: int) -> None:
        if snapshot.version() < version:
            score_inputs = kpi_tables.select_score_inputs(
                self._totals.as_of(version), ["supplier_name"]
            )
            snapshot.write(kpi_tables.with_reliability_score(score_inputs), version)

    def read(self) -> DataFrame:
        """Return the current scores; `previous_score` is null for suppliers missing from the initial snapshot."""
        latest_snapshot = (
            self._current if self._current.version() > 0 else self._initial
        )
        initial_scores = self._initial.read().select(
            "supplier_name", col(SCORE_COLUMN).alias("previous_score")
        )
        return latest_snapshot.read().join(initial_scores, "supplier_name", "left")


class CategoryKpis:
    """Persisted, unrounded KPIs for every category in a store."""

    SCHEMA = build_schema(
        category=STRING,
        total_products=BIGINT,
        total_stock=BIGINT,
        total_inventory_value=DOUBLE,
        low_stock_count=BIGINT,
        active_products=BIGINT,
        low_stock_pct=DOUBLE,
        avg_turnover_rate=DOUBLE,
    )

    def __init__(self, store: InventoryStore, path: str):
        required_totals = (
            "total_products",
            "total_stock",
            "value_sum",
            "low_stock_count",
            "active_products",
            "turnover_sum",
        )
        self._store = store
        self._totals = IncrementalTotals(
            store, f"{path}/totals", "catagory", required_totals
        )
        self._current = SnapshotTable(store.spark, f"{path}/current", self.SCHEMA)

    def refresh(self) -> None:
        """Update the KPIs to the latest store version."""
        version = self._store.table.version()
        kpi_columns = alias_columns(
            category="catagory",
            total_inventory_value=exact_sum_to_double("value_sum"),
            low_stock_pct="100D * low_stock_count / total_products",
            avg_turnover_rate=exact_sum_to_double("turnover_sum")
            / col("total_products"),
        )
        self._current.write(
            self._totals.as_of(version).select("*", *kpi_columns), version
        )

    def read(self) -> DataFrame:
        """Return the current category KPIs."""
        return self._current.read()
