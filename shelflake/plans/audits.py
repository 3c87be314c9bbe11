"""Audits that reconcile inventory row and cell counts from raw to gold."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    desc,
    expr,
    first,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from shelflake.concurrency import run_concurrently
from shelflake.functions.columns import any_of, evaluate_once, alias_columns
from shelflake.functions.missing import is_missing
from shelflake.functions.text import normalise_name
from shelflake.operators import outliers
from shelflake.operators.copies import count_duplicates
from shelflake.operators.joins import LookupTable
from shelflake.operators.profiling import count_cells_per_column, is_null
from shelflake.plans import gold_rows, inventory
from shelflake.plans.gold_rows import Cleaning
from shelflake.plans.segmentation import has_valid_features
from shelflake.plans.segments import PRODUCT_CONFIG
from shelflake.schemas import INVENTORY_RAW_SCHEMA, STRING
from shelflake.sources.tables import create_small_df
from shelflake.sources.warehouse import WAREHOUSE_TYPES, out_of_range


def count_missing_values(raw_df: DataFrame) -> DataFrame:
    """Count the missing values in each raw column, and the rows where only that column is missing."""
    return count_cells_per_column(
        evaluate_once(raw_df, has_one_gap=inventory.missing_cells() == 1),
        INVENTORY_RAW_SCHEMA.names,
        missing_cells=is_missing,
        sole_missing_rows=lambda field: col("has_one_gap") & is_missing(field),
    )


def count_missing_by_layer(raw_df: DataFrame, cleaning: Cleaning) -> DataFrame:
    """Count missing values per source column at each stage, including the nulls added by failed casts.

    Columns with no missing values at any stage are omitted.
    """
    # Only rows with a failed cast have nulls to count, so only those rows need to be deduplicated.
    silver_df = inventory.silver_rows(
        raw_df.filter(any_of(map(isnull, gold_rows.build_cast_expressions().values())))
    )
    raw_df, silver_df = (
        df.withColumnRenamed("catagory", "category") for df in (raw_df, silver_df)
    )
    columns = [
        name.replace("catagory", "category") for name in INVENTORY_RAW_SCHEMA.names
    ]
    stages = {
        "missing_raw": (raw_df, is_missing),
        "missing_silver": (silver_df, is_null),
        "missing_typed": (gold_rows.cast_columns(silver_df), is_null),
        "missing_clean": (cleaning.rows, is_null),
    }
    count_dfs = [
        count_cells_per_column(df, columns, **{stage: predicate})
        for stage, (df, predicate) in stages.items()
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            count_dfs,
        )
        .groupBy("column_name")
        .agg(*alias_columns(**{stage: f"max({stage})" for stage in stages}))
        .filter(greatest(*stages) > 0)
        .withColumn("added_by_cast", expr("missing_typed - missing_silver"))
        .select(
            "column_name",
            "missing_raw",
            "missing_silver",
            "missing_typed",
            "added_by_cast",
            "missing_clean",
        )
    )


def count_silver_dropped_rows(raw_df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the raw row count and the number of rows dropped by each silver step, in step order."""
    validated_df = inventory.with_rejection_reason(
        count_duplicates(raw_df.select(*INVENTORY_RAW_SCHEMA.names))
    )
    counts_df = validated_df.agg(
        *alias_columns(
            rows="nvl(sum(copies), 0)",
            raw_duplicates="nvl(sum(copies - 1), 0)",
            missing_values="count_if(reason = 'missing_value')",
            unreadable_price="count_if(reason = 'unreadable_price')",
            negative_stock="count_if(reason = 'negative_stock')",
            negative_price="count_if(reason = 'negative_price')",
        )
    )
    counts = counts_df.first().asDict()
    return counts.pop("rows"), counts


def build_row_funnel(raw_df: DataFrame) -> DataFrame:
    """Report the input, removed and remaining row counts of each cleaning step, from raw to the segmentation input."""
    (rows_in, removed_by_step), cleaning = run_concurrently(
        raw_df.sparkSession,
        lambda: count_silver_dropped_rows(raw_df),
        lambda: Cleaning.of(
            inventory.get_valid_rows(raw_df), keep=PRODUCT_CONFIG.features
        ),
    )
    clean_count, usable_count = cleaning.rows.agg(
        F.count("*"),
        count_if(has_valid_features(cleaning.rows, PRODUCT_CONFIG.features)),
    ).first()
    distinct_count = cleaning.fences[0].rows_in
    removed_by_step["typed_duplicates"] = (
        rows_in - sum(removed_by_step.values()) - distinct_count
    )
    removed_by_step["outliers"] = distinct_count - clean_count
    removed_by_step["missing_features"] = clean_count - usable_count

    steps = []
    for step_no, (step_name, rows_removed) in enumerate(removed_by_step.items(), 1):
        steps.append(
            (step_no, step_name, rows_in, rows_removed, rows_in - rows_removed)
        )
        rows_in -= rows_removed
    schema = "step_no int, step_name string, rows_in bigint, rows_removed bigint, rows_left bigint"
    return create_small_df(raw_df.sparkSession, steps, schema)


def find_duplicate_products(raw_df: DataFrame) -> DataFrame:
    """Return each duplicated product with its row count at each stage and whether its versions conflict.

    Duplicate IDs are found from `product_id` alone, so that only their rows are compared on all columns.
    """
    with_id_df = raw_df.select(*INVENTORY_RAW_SCHEMA.names).filter(
        ~is_missing(INVENTORY_RAW_SCHEMA["product_id"])
    )
    duplicate_ids = LookupTable(
        with_id_df.groupBy("product_id").count().filter("count > 1").drop("count"),
        ["product_id"],
    )
    typed_df = gold_rows.cast_columns(
        inventory.to_silver(
            inventory.with_rejection_reason(
                count_duplicates(duplicate_ids.prefilter(with_id_df))
            )
        )
    )
    version = when(isnull("reason"), struct(*typed_df.drop("copies", "reason").columns))
    versions_df = typed_df.groupBy("product_id", version.alias("version")).agg(
        *alias_columns(copies="sum(copies)", texts="count(*)")
    )
    return (
        versions_df.groupBy("product_id")
        .agg(
            *alias_columns(
                raw_rows="sum(copies)",
                distinct_raw_rows="sum(texts)",
                silver_rows="sum(if(version IS NULL, 0, texts))",
                typed_versions="count(version)",
                conflicting="count(version) > 1",
            )
        )
        .filter("raw_rows > 1")
    )


def find_supplier_name_variants(silver_df: DataFrame) -> DataFrame:
    """Return supplier names that differ only in case or whitespace, each with the most frequent spelling."""
    spellings_df = silver_df.groupBy("supplier_name").agg(
        *alias_columns(products="count(*)")
    )
    name_window = Window.partitionBy(normalise_name(col("supplier_name")))
    return spellings_df.select(
        "*",
        *alias_columns(
            usual_spelling=first("supplier_name").over(
                name_window.orderBy(desc("products"), "supplier_name")
            ),
            spellings=F.count("*").over(name_window),
            supplier_products=F.sum("products").over(name_window),
        ),
    ).filter("spellings > 1")


def summarise_outlier_impact(cleaning: Cleaning) -> DataFrame:
    """Compare product counts, value and mean price per category before and after deduplication and outlier removal."""
    return (
        cleaning.distinct.withColumn("kept", outliers.within(cleaning.fences))
        .groupBy("category")
        .agg(
            *alias_columns(
                products_before="sum(copies)",
                duplicates_removed="sum(copies - 1)",
                outliers_removed="count(*) - count_if(kept)",
                products_after="count_if(kept)",
                value_before="sum(copies * inventory_value)",
                value_after="sum(if(kept, inventory_value, 0))",
                avg_price_before="sum(copies * unit_price) / sum(copies)",
                avg_price_after="avg(unit_price) FILTER (WHERE kept)",
            )
        )
    )


def summarise_iterative_outlier_removal(distinct_df: DataFrame) -> DataFrame:
    """Report the rows and inventory value left after each round of outlier removal, until a round removes nothing."""
    bounds_per_round = outliers.fit_bounds_until_stable(
        distinct_df, gold_rows.OUTLIER_COLUMNS
    )
    # Aggregate in a single pass, grouping by the first round that removes each row; 0 means never removed.
    removal_round = array_position(
        array(*map(outliers.within, bounds_per_round)), False
    )
    round_totals = (
        distinct_df.groupBy(removal_round)
        .agg(F.count("*"), F.sum("inventory_value"))
        .collect()
    )

    report = []
    for round_no, bounds in enumerate(bounds_per_round, 1):
        remaining = [
            (count, value)
            for removed_in, count, value in round_totals
            if removed_in == 0 or removed_in > round_no
        ]
        rows_in = bounds[0].rows_in
        rows_left = sum(count for count, _ in remaining)
        report.append(
            (
                round_no,
                rows_in,
                rows_in - rows_left,
                rows_left,
                float(sum(value for _, value in remaining)),
            )
        )
    schema = "round_no int, rows_in bigint, rows_removed bigint, rows_left bigint, inventory_value_left double"
    return create_small_df(distinct_df.sparkSession, report, schema)


def check_warehouse_compatibility(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report, per table and column, the nulls that a warehouse load would fill and the totals that would overflow."""

    def build_column_check(table_name: str, field: StructField) -> Column:
        quoted_name = f"`{field.name}`"
        numeric_sql = (
            "double(NULL)" if field.dataType == STRING else f"double({quoted_name})"
        )
        return struct(
            *alias_columns(
                table_name=lit(table_name),
                column_name=lit(field.name),
                warehouse_type=lit(WAREHOUSE_TYPES[field.dataType]),
                null_values=f"count_if({quoted_name} IS NULL)",
                min_value=f"min({numeric_sql})",
                max_value=f"max({numeric_sql})",
                out_of_range=out_of_range(field),
            )
        )

    check_dfs = [
        df.agg(
            array(*(build_column_check(name, field) for field in df.schema)).alias(
                "checks"
            )
        ).select(inline("checks"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, check_dfs)
