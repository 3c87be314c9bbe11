"""End-to-end pipeline from inventory CSV files to the gold KPI tables, resumable at each layer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelflake import schemas
from shelflake.concurrency import run_concurrently
from shelflake.jobs import bronze, gold
from shelflake.plans import inventory, kpi_tables
from shelflake.plans.gold_rows import Cleaning
from shelflake.sources import folders
from shelflake.sources.run_log import RunLog
from shelflake.sources.scratch import scratch_scope
from shelflake.sources.tables import read_parquet, write_parquet
from shelflake.sources.warehouse import WarehouseTable

LAYERS = ("bronze", "silver", "gold")


class MedallionRun:
    """A pipeline run, identified by its run time, with its own directory under `output`.

    Each layer is built from the persisted previous layer, and its `_FINISHED` marker is written last.
    Restarting the same run skips finished layers, and unfinished layers are never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        run_time: str,
        source_format: str = "csv",
    ):
        self.spark = spark
        self.source = source
        self.source_format = source_format
        self.output = output
        self.run_time = run_time

    def run(self, layer: str | None = None) -> None:
        """Build all unfinished layers in order, or only `layer` if given."""
        with RunLog(self.spark, self.output, "medallion", self.run_time) as log:
            for name in LAYERS if layer is None else [layer]:
                if self.is_finished(name):
                    log.info(f"{name}.status", "skipped")
                else:
                    self._build(name, log)

    def _build(self, layer: str, log: RunLog) -> None:
        builders = {
            "bronze": self._build_bronze,
            "silver": self._build_silver,
            "gold": self._build_gold,
        }
        with log.step(layer), scratch_scope(self.spark):
            log.counts(f"{layer}.rows", builders[layer](self.folder(layer)))
            folders.touch(self.spark, f"{self.folder(layer)}/_FINISHED")

    def folder(self, layer: str) -> str:
        """Return the output directory for a layer of this run."""
        return f"{bronze.get_run_dir(self.output, self.run_time)}/{layer}"

    def is_finished(self, layer: str) -> bool:
        """Return whether a layer has been fully written."""
        return folders.exists(self.spark, f"{self.folder(layer)}/_FINISHED")

    def read_gold(self, table: WarehouseTable) -> DataFrame:
        """Read one of the three gold KPI tables."""
        schema = schemas.build_schema(table.columns, gold_processed_at=schemas.STRING)
        return read_parquet(
            self.spark, f"{self._finished_folder('gold')}/{table.name}", schema
        )

    def _finished_folder(self, layer: str) -> str:
        if not self.is_finished(layer):
            raise folders.MissingInputError(
                f"The {layer} layer at {self.folder(layer)} is not finished. Run it first."
            )
        return self.folder(layer)

    def _build_bronze(self, layer_dir: str) -> dict[str, int]:
        expected_header = schemas.INVENTORY_HEADER
        row_count = bronze.ingest_files(
            self.spark,
            self.source,
            layer_dir,
            self.run_time,
            expected_header,
            self.source_format,
        )
        return {"records": row_count}

    def _build_silver(self, layer_dir: str) -> dict[str, int]:
        bronze_df = bronze.read_bronze_inventory(
            self.spark, self._finished_folder("bronze"), self.run_time
        )
        return {
            "inventory": write_parquet(
                inventory.silver_rows(bronze_df), f"{layer_dir}/inventory"
            )
        }

    def _build_gold(self, layer_dir: str) -> dict[str, int]:
        silver_df = read_parquet(
            self.spark,
            f"{self._finished_folder('silver')}/inventory",
            schemas.SILVER_INVENTORY,
        )
        clean_df = Cleaning.of(silver_df, keep=kpi_tables.INPUT_COLUMNS).rows

        def write_table(table: WarehouseTable) -> tuple[str, int]:
            kpi_df = gold.stamped(gold.KPI_BUILDERS[table](clean_df), self.run_time)
            return table.name, write_parquet(kpi_df, f"{layer_dir}/{table.name}")

        return dict(
            run_concurrently(
                self.spark,
                *(partial(write_table, table) for table in gold.KPI_BUILDERS),
            )
        )
