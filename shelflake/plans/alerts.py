"""Low-stock alerts: one per continuous period in which a product is below its reorder level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lead, max_by, struct

from shelflake.functions.columns import alias_columns
from shelflake.operators.ordering import with_range_slices
from shelflake.plans.inventory import CHANGE_ORDER
from shelflake.schemas import BIGINT, STRING, TIMESTAMP, build_schema

_STOCK_LEVEL_SCHEMA = build_schema(
    update_id=BIGINT,
    product_id=STRING,
    supplier_name=STRING,
    stock_quantity=BIGINT,
    reorder_level=BIGINT,
)
STOCK_HISTORY_SCHEMA = build_schema(_STOCK_LEVEL_SCHEMA, changed_at=TIMESTAMP)
ALERTS_SCHEMA = build_schema(
    _STOCK_LEVEL_SCHEMA, raised_at=TIMESTAMP, cleared_at=TIMESTAMP
)


def low_stock_alerts(history_df: DataFrame) -> DataFrame:
    """Return the updates that take a product below its reorder level, each with the time stock recovered.

    The history can be skewed towards best sellers, so it is range-partitioned into slices. Summaries of the
    other slices determine whether a slice starts in a low-stock period and when its last such period ends.
    """
    slice_keys = ["product_id", "slice"]
    updates_df = (
        with_range_slices(
            history_df.select(*STOCK_HISTORY_SCHEMA.names),
            ["product_id", *CHANGE_ORDER],
        )
        .withColumn("is_low", expr("stock_quantity < reorder_level"))
        .withColumn("recovered_at", expr("if(is_low, NULL, changed_at)"))
    )

    slices_desc_window = Window.partitionBy("product_id").orderBy(desc("slice"))
    slice_boundaries_df = (
        updates_df.groupBy(*slice_keys)
        .agg(
            *alias_columns(
                ends_low=max_by("is_low", struct(*CHANGE_ORDER)),
                recovered_at="min(recovered_at)",
            )
        )
        .select(
            *slice_keys,
            *alias_columns(
                starts_in_spell=lead("ends_low").over(slices_desc_window),
                recovers_later=F.min("recovered_at").over(
                    slices_desc_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            ),
        )
        .filter("starts_in_spell OR recovers_later IS NOT NULL")
    )

    # Sort newest first so the window frame is unbounded preceding, which Spark evaluates in a single pass.
    updates_desc_window = Window.partitionBy(*slice_keys).orderBy(
        *map(desc, CHANGE_ORDER)
    )
    return (
        updates_df.withColumn("was_low", lead("is_low").over(updates_desc_window))
        .withColumn("recovers", F.min("recovered_at").over(updates_desc_window))
        .filter("is_low AND was_low IS NOT TRUE")
        .join(slice_boundaries_df, slice_keys, "left")
        .filter("NOT coalesce(was_low, starts_in_spell, false)")
        .select(
            *_STOCK_LEVEL_SCHEMA.names,
            *alias_columns(
                raised_at="changed_at", cleared_at="nvl(recovers, recovers_later)"
            ),
        )
    )
