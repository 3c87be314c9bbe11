"""Upserts on plain Parquet that replace rows by key, reading and rewriting only the affected buckets."""

import json
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelflake.functions.columns import none_of
from shelflake.operators.joins import LookupTable
from shelflake.operators.ordering import get_first_per_group
from shelflake.schemas import INT, build_schema
from shelflake.sources import folders
from shelflake.sources.scratch import materialise
from shelflake.sources.tables import create_small_df, write_parquet

MIN_BUCKETS = 32


class KeyedTable:
    """A versioned, copy-on-write table bucketed by key. Each change is joined to the affected buckets and rewrites them.

    Version 0 is the initial table. Each change adds a version, committed atomically by a marker file. Written
    buckets are partitioned by `sign` into inserted (1), unchanged (0) and deleted (-1) rows, so that `changes` can
    skip the unchanged ones. The bucket count is fixed at creation: one per shuffle partition, at least MIN_BUCKETS.
    To look up rows by another column, pass it as `bucket_by`; it must be functionally dependent on the key.

    Bucketing shuffles all written rows and saves nothing while every change affects every bucket. A table can
    therefore start *flat*: each version is unpartitioned, with `sign` as a regular column. The first change that
    leaves a bucket untouched permanently converts the whole table to the bucketed layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        bucket_by: str | None = None,
    ):
        if folders.exists(spark, f"{path}/_BUCKETS_*"):
            raise ValueError(
                f"The table at {path} has an older layout. Build it again in a new folder."
            )
        self.spark = spark
        self.path = path
        self.key = key
        self.columns = schema.names
        self.bucket_by = bucket_by or key
        self._address = sorted({key, self.bucket_by})
        self._schema = build_schema(schema, sign=INT)
        self._new_buckets = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")), MIN_BUCKETS
        )

    def version(self) -> int:
        """Return the latest version. Versions are contiguous, so a binary search avoids a directory listing."""
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._is_committed(version),
        )

    def create(self, df: DataFrame, flat: bool = False) -> None:
        """Write the initial rows, which may contain duplicate keys. Does nothing if the table already exists."""
        if not self._is_committed(self.version()):
            self._commit(self._signed(df, 1), 0, flat)

    def buckets_of(self, df: DataFrame) -> list[str]:
        """Return the distinct buckets that the rows of `df` hash to."""
        return df.agg(collect_set(self._bucket())).first()[0]

    def read(
        self, version: int | None = None, buckets: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given buckets (default: all) as of a version (default: latest). This is a plain scan."""
        version = self.version() if version is None else version
        index = self._index(version)
        selected_buckets = index if buckets is None else set(buckets)
        if self._is_flat(version):
            df = self._scan([self._folder(version)])
            if len(selected_buckets) < len(index):
                df = df.filter(self._bucket().isin(selected_buckets))
        else:
            paths = [
                f"{self._folder(index[bucket])}/bucket={bucket}"
                for bucket in selected_buckets
                if index[bucket] is not None
            ]
            df = self._scan(paths)
        return df.filter("sign >= 0").select(*self.columns)

    def upsert(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert the latest row per key by `order_by`, replacing the key's existing rows only if it is newer.

        Existing rows with nulls in `order_by` count as oldest, so they are excluded from the comparison. Replayed
        or stale rows have no effect, so the result does not depend on batch order or batch boundaries.
        """
        candidates_df = df.select(*self.columns, lit(True).alias("is_row"))
        key_lookup = LookupTable(
            df.select(*self._address).distinct(),
            [self.key],
            buckets=collect_set(self._bucket()),
        )
        existing_df = self.read(buckets=list(key_lookup.found["buckets"])).select(
            self.key, *order_by
        )
        existing_df = key_lookup.prefilter(
            existing_df.filter(none_of(map(isnull, order_by)))
        )
        candidates_df = candidates_df.unionByName(
            existing_df.withColumn("is_row", lit(False)), allowMissingColumns=True
        )
        updates_df = materialise(
            get_first_per_group(
                candidates_df, [self.key], [*map(desc, order_by), "is_row"]
            ).filter("is_row")
        )
        self._merge(updates_df, updates_df)

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace all existing rows for the keys in `keys_df` or `df` with `df`, which may have any number of rows per key."""
        df = materialise(df.select(*self.columns))
        self._merge(keys_df.select(*self._address).union(df.select(*self._address)), df)

    def changes(self, after: int, through: int) -> DataFrame:
        """Return the rows inserted (`sign` 1) and deleted (-1) between two versions. The table is empty before version 0."""
        if after < 0:
            return self._signed(self.read(through), 1)
        layouts = {
            self._folder(version): self._is_flat(version)
            for version in range(after + 1, through + 1)
        }
        flat_df = self._scan([folder for folder, is_flat in layouts.items() if is_flat])
        bucketed_df = self._scan(
            [folder for folder, is_flat in layouts.items() if not is_flat]
        )
        changes_df = flat_df.unionByName(bucketed_df, allowMissingColumns=True)
        inserted_df, deleted_df = (
            changes_df.filter(col("sign") == sign).select(*self.columns)
            for sign in (1, -1)
        )
        if through - after > 1:
            inserted_df, deleted_df = inserted_df.exceptAll(
                deleted_df
            ), deleted_df.exceptAll(inserted_df)
        return self._signed(inserted_df, 1).union(self._signed(deleted_df, -1))

    def _bucket(self) -> Column:
        return pmod(
            xxhash64(self.bucket_by), lit(len(self._index(self.version())))
        ).cast("string")

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        return df.select(*self.columns, lit(sign).alias("sign"))

    def _folder(self, version: int) -> str:
        return f"{self.path}/full/batch={version}"

    def _marker(self, version: int) -> str:
        return f"{self.path}/changes/_VERSION_{version}"

    def _is_committed(self, version: int) -> bool:
        return folders.exists(self.spark, self._marker(version))

    def _is_flat(self, version: int) -> bool:
        return folders.exists(
            self.spark, f"{self._folder(version)}/_FLAT"
        ) and self._is_committed(version)

    def _index(self, version: int) -> dict[str, int | None]:
        """Map each bucket to the version that last wrote it, or None if it was never written."""
        if version <= 0 and not self._is_committed(version):
            return dict.fromkeys(map(str, range(self._new_buckets)))
        return json.loads(
            folders.read_text(self.spark, f"{self._folder(version)}/_INDEX")
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self._schema)
        return (
            self.spark.read.schema(self._schema)
            .option("basePath", f"{self.path}/full")
            .parquet(*paths)
        )

    def _merge(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Commit a new version in which `df` replaces all rows matching `keys_df`, which must include every key in `df`."""
        replaced_keys = LookupTable(
            keys_df.select(self.key).distinct().withColumn("sign", lit(-1)), [self.key]
        )
        if not replaced_keys.is_empty:
            version = self.version()
            affected_buckets = self.buckets_of(keys_df)
            is_flat = self._is_flat(version)
            existing_df = replaced_keys.join(
                self.read(version, None if is_flat else affected_buckets)
            ).fillna(0, "sign")
            stays_flat = is_flat and len(affected_buckets) == len(self._index(version))
            self._commit(
                existing_df.unionByName(self._signed(df, 1)), version + 1, stays_flat
            )

    def _commit(self, df: DataFrame, version: int, flat: bool) -> None:
        """Write and commit a version. Rebalancing keeps files per bucket low while splitting skewed buckets across tasks."""
        folder = self._folder(version)
        if flat:
            write_parquet(df, folder)
            folders.touch(self.spark, f"{folder}/_FLAT")
        else:
            bucketed_df = df.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            write_parquet(bucketed_df, folder, ["bucket", "sign"])
        written_buckets = {
            path.rpartition("=")[2]: version
            for path in folders.matching(self.spark, f"{folder}/bucket=*")
        }
        folders.write_text(
            self.spark,
            f"{folder}/_INDEX",
            json.dumps(self._index(version - 1) | written_buckets),
        )
        folders.touch(self.spark, self._marker(version))
