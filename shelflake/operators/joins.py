"""Joins against a lookup table with unique keys, robust to any table size and key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from shelflake.sources.scratch import materialise_with_metrics

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 50_000
# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MOST_HOT_KEYS = 10_000
MOST_SALTS = 10_000

_ROW_OVERHEAD_BYTES = 32


class LookupTable:
    """A materialised table with one row per key, whose estimated size determines the join strategy.

    A small table is broadcast, so the other side is not shuffled. Otherwise both sides are shuffled,
    and hot keys are salted to distribute their rows across tasks. Any `aggregates` over the table
    are computed during materialisation and exposed in `found`.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], **aggregates: Column | str
    ):
        self.keys = list(keys)
        size_sql = f"nvl(sum({_row_size_sql(rows.schema)}), 0)"
        self.rows, self.found = materialise_with_metrics(
            rows, bytes=size_sql, **aggregates
        )
        self.is_empty = self.found["bytes"] == 0
        self.is_small = self.found["bytes"] <= BROADCAST_BYTES

    def join(
        self, rows: DataFrame, how: str = "left", skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Join `rows` to this table using a `left`, `inner`, `semi` or `anti` join.

        Detecting hot keys takes an extra pass over `rows`. If `rows` is expensive to compute, pass a cheaper
        DataFrame with a similar key distribution as `skewed_like`. This affects performance, never the result.
        """
        if self.is_small:
            return rows.join(broadcast(self.rows), self.keys, how)
        return self._salted_join(
            rows, how, rows if skewed_like is None else skewed_like
        )

    def prefilter(self, rows: DataFrame) -> DataFrame:
        """Semi-join `rows` to this table if it can be broadcast; otherwise return `rows` unchanged to avoid a shuffle."""
        return self.join(rows, "semi") if self.is_small else rows

    def _salted_join(
        self, rows: DataFrame, how: str, skewed_like: DataFrame
    ) -> DataFrame:
        # Identify keys by their hash, which has a fixed size and is also defined for null keys.
        key_hash = xxhash64(*self.keys).alias("_key_hash")
        hot_keys_df, metrics = materialise_with_metrics(
            skewed_like.groupBy(key_hash)
            .count()
            .filter(col("count") > ROWS_PER_SALT)
            .orderBy(desc("count"), "_key_hash")
            .limit(MOST_HOT_KEYS)
            .selectExpr(
                "_key_hash",
                f"least(ceil(count / {ROWS_PER_SALT}), {MOST_SALTS}) AS _salts",
            ),
            keys="count(*)",
        )
        if not metrics["keys"]:
            return rows.join(self.rows, self.keys, how)

        def add_salt_counts(df: DataFrame) -> DataFrame:
            return (
                df.select("*", key_hash)
                .join(broadcast(hot_keys_df), "_key_hash", "left")
                .fillna(1, "_salts")
            )

        # Salts must be deterministic across task retries, so avoid rand(). The partition ID spreads exact duplicates.
        salt = pmod(xxhash64(*rows.columns, spark_partition_id()), "_salts")
        salted_df = add_salt_counts(rows).select(*rows.columns, salt.alias("_salt"))
        replicated_df = add_salt_counts(self.rows).select(
            *self.rows.columns, expr("explode(sequence(0, _salts - 1)) AS _salt")
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def _row_size_sql(schema: StructType) -> str:
    """Build a SQL expression that estimates a row's size in bytes in a broadcast hash table."""
    size_terms = [f"{_ROW_OVERHEAD_BYTES + 8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_terms.append(f"nvl(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_terms.append(
                f"2 * nvl(octet_length(CAST(`{field.name}` AS STRING)), 0)"
            )
    return " + ".join(size_terms)
