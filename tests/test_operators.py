"""Test joins, deduplication, ranking, quantiles, outliers and upserts against simple reference implementations."""

import math
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from shelflake.operators import copies, joins, ordering, outliers, profiling, quantiles
from shelflake.operators.keyed_table import MIN_BUCKETS, KeyedTable
from shelflake.schemas import BIGINT, STRING, build_schema
from shelflake.sources import folders
from tests import brute_force
from tests.compare import assert_same_rows
from tests.rows import frame
from tests.workload import workload

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
VERSIONS_SCHEMA = build_schema(key=STRING, changed=BIGINT)


def max_partition_fraction(df) -> float:
    partition_ids = [
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    ]
    return np.bincount(partition_ids).max() / len(partition_ids)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates of one row and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    return spark.range(6_000, numPartitions=12).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS payload"
    )


@pytest.fixture
def names(spark):
    return spark.range(300).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "array(id) AS name"
    )


@pytest.fixture
def without_broadcasts(monkeypatch, configure):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, names, without_broadcasts, how):
    lookup = joins.LookupTable(names, ["key"])
    assert not lookup.is_small
    assert_same_rows(lookup.join(skewed, how), skewed.join(names, "key", how))


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    skewed, names, without_broadcasts
):
    assert max_partition_fraction(skewed.join(names, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(joins.LookupTable(names, ["key"]).join(skewed)) < 1 / 4
    )


def test_inaccurate_skew_hint_does_not_change_result(skewed, names, without_broadcasts):
    joined_df = joins.LookupTable(names, ["key"]).join(
        skewed, skewed_like=skewed.withColumn("key", lit("7"))
    )
    assert_same_rows(joined_df, skewed.join(names, "key", "left"))


def test_table_with_few_large_rows_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert joins.LookupTable(
        spark.range(3).selectExpr("id", "'short' AS note"), ["id"]
    ).is_small
    assert not joins.LookupTable(
        spark.range(3).selectExpr("id", "array(repeat('x', 5000)) AS notes"), ["id"]
    ).is_small


def test_deduplication_handles_nulls_nans_and_signed_zeros(spark):
    pairs = [
        ("a", math.nan),
        ("a", -math.nan),
        (None, 0.0),
        (None, -0.0),
        ("", 0.0),
        ("a", None),
        ("A", None),
    ]
    df = frame(
        spark,
        [{"name": name, "rate": rate} for name, rate in pairs * 3],
        "rate double, name string",
    )
    assert sorted(row.copies for row in copies.count_duplicates(df).collect()) == [
        3,
        3,
        3,
        6,
        6,
    ]
    assert_same_rows(copies.deduplicate_rows(df), df.distinct())


def test_expand_duplicates_restores_rows_across_partitions(skewed, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_CHUNK", 30)
    restored_df = copies.expand_duplicates(copies.count_duplicates(skewed))
    assert_same_rows(restored_df, skewed)
    assert max_partition_fraction(restored_df) < 1 / 4


def test_top_n_per_group_applies_limit_before_shuffle(skewed, capsys):
    top_df = ordering.top_n_per_group(skewed, ["key"], 2, [desc("payload")], "place")
    top_df.explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[-1]
    assert sorted(top_df.where("key IS NULL").collect()) == [
        (None, 5996, 2),
        (None, 5999, 1),
    ]


def test_range_slices_are_ordered_and_split_hot_key(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = ordering.with_range_slices(
        spark.range(3_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id"),
        ["key", "id"],
    )
    sorted_pdf = df.toArrow().to_pandas().sort_values(["key", "id"])
    assert sorted_pdf["slice"].is_monotonic_increasing
    assert sorted_pdf[sorted_pdf.key == 0]["slice"].nunique() > 2


def generate_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(11)
    return {
        "one value": np.array([3.5]),
        "two values": np.array([-1.0, 4.0]),
        "constant": np.full(50, 0.1),
        "around zero": np.r_[rng.normal(size=5_001), 0.0, -0.0, 5e-324],
        "one frequent value": np.r_[np.full(2_000, 2.49), rng.lognormal(1, 1, 4_002)],
        "narrow and far off": 1e9 + rng.random(3_000) * 1e-3,
        "neighbouring doubles": 1 + np.arange(1_000) * 2.0**-52,
        "every magnitude": rng.choice([-1, 1], 2_000)
        * 10.0 ** rng.uniform(-300, 300, 2_000),
    }


@pytest.mark.parametrize("name", generate_distributions())
def test_exact_quantiles_match_numpy(spark, name):
    values = generate_distributions()[name]
    df = spark.createDataFrame(pa.table({"x": [*values, None, math.nan]}))
    count, actual = quantiles.exact_quantiles(df, "x", PROBABILITIES)
    assert count == len(values)
    np.testing.assert_allclose(actual, np.quantile(values, PROBABILITIES), rtol=4e-16)


@pytest.mark.parametrize(
    "method", [quantiles.exact_quantiles, quantiles.approximate_quantiles]
)
def test_quantiles_are_none_when_all_values_are_missing(spark, method):
    assert method(
        frame(spark, [{}, {"x": math.nan}], "x double"), "x", [0.25, 0.75]
    ) == (0, [None, None])


def test_group_quantiles_are_exact_when_group_spans_range_slices(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    groups = generate_distributions()
    df = frame(
        spark,
        [{"key": key, "x": x} for key in groups for x in groups[key]],
        "key string, x double",
    )
    actual = quantiles.exact_quantiles_by_group(
        df, ["key"], "x", {"q1": 0.25, "q3": 0.75}
    ).collect()
    assert {row.key: row.value_count for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for row in actual:
        np.testing.assert_allclose(
            [row.q1, row.q3], np.quantile(groups[row.key], [0.25, 0.75]), rtol=4e-16
        )


def test_outlier_bounds_are_fitted_sequentially_on_filtered_rows(spark):
    # The two stock outliers widen the price IQR. Once they are removed, a price of 30 is also an outlier.
    pdf = pd.DataFrame(
        {
            "stock": [5, 5, 6, 6, 7, 7, 8, 900, 950],
            "price": [1, 2, 2, 3, 3, 4, 30, 40, 50],
        }
    )
    df = spark.createDataFrame(pa.table(pdf))
    for columns, expected_prices in [
        (["stock", "price"], [1, 2, 2, 3, 3, 4]),
        (["price", "stock"], [1, 2, 2, 3, 3, 4, 30]),
    ]:
        inliers_df = df.where(outliers.within(outliers.fit_outlier_bounds(df, columns)))
        assert sorted(row.price for row in inliers_df.collect()) == expected_prices
        assert (
            brute_force.remove_outliers(pdf, columns).price.tolist() == expected_prices
        )


def test_outlier_bounds_are_inclusive_despite_floating_point_error(spark):
    df = frame(
        spark,
        [{"x": x} for x in (-0.2 - 1e-8, -0.2, 0.6, 0.6 + 1e-8, None)],
        "x double",
    )
    inliers_df = df.where(
        outliers.within([outliers.OutlierBounds("x", rows_in=4, q1=0.1, q3=0.3)])
    )
    assert sorted(row.x for row in inliers_df.collect()) == [-0.2, 0.6]


def test_column_drift_detection_is_case_and_whitespace_sensitive():
    assert profiling.detect_column_drift(["id", "Age ", "Note"], ["ID", "Note"]) == (
        ["ID"],
        ["id", "Age "],
    )


def test_upsert_keeps_latest_row_per_key_and_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, "key")
    table.create(
        frame(
            spark, [{"key": key} for key in ("0", "0", "kept", "kept")], VERSIONS_SCHEMA
        )
    )
    updates = [
        {"key": str(sequence % 12), "changed": sequence}
        for sequence in Random(2).sample(range(36), 36)
    ]
    for batch in (updates[:12], updates[12:24], updates[24:]):
        table.upsert(frame(spark, batch, VERSIONS_SCHEMA), ["changed"])
    table.upsert(frame(spark, updates, VERSIONS_SCHEMA), ["changed"])

    latest_by_key = {
        row["key"]: row for row in sorted(updates, key=lambda row: row["changed"])
    }
    assert table.version() == 3
    assert_same_rows(
        table.read(),
        frame(
            spark, [{"key": "kept"}] * 2 + list(latest_by_key.values()), VERSIONS_SCHEMA
        ),
    )

    changes_df = table.changes(after=1, through=3)
    inserted_df, deleted_df = (
        changes_df.where(col("sign") == sign).drop("sign") for sign in (1, -1)
    )
    assert_same_rows(
        table.read(1).exceptAll(deleted_df).union(inserted_df), table.read(3)
    )


def test_replacing_key_with_no_rows_deletes_it(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, "key")
    table.create(
        frame(spark, [{"key": key, "changed": 0} for key in "abc"], VERSIONS_SCHEMA)
    )
    replacement_df = frame(
        spark, [{"key": "b", "changed": 1}, {"key": "b", "changed": 2}], VERSIONS_SCHEMA
    )
    table.replace(
        frame(spark, [{"key": "a"}, {"key": "b"}], VERSIONS_SCHEMA), replacement_df
    )
    assert sorted(table.read().collect()) == [("b", 1), ("b", 2), ("c", 0)]


def test_small_upsert_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, "key")
    table.create(
        spark.range(MIN_BUCKETS * 1_000).selectExpr(
            "string(id) AS key", "bigint(NULL) AS changed"
        )
    )
    updates_df = frame(
        spark, [{"key": str(key), "changed": 1} for key in range(10)], VERSIONS_SCHEMA
    )
    buckets = table.buckets_of(updates_df)
    with workload(spark) as metrics:
        table.upsert(updates_df, ["changed"])
        assert table.changes(after=0, through=1).count() == 20
    assert 0 < metrics.rows_read < len(buckets) * 1_100

    table.upsert(updates_df.withColumn("changed", col("changed") + 1), ["changed"])
    assert {
        bucket_dir.name for bucket_dir in tmp_path.glob("full/batch=2/bucket=*")
    } == {f"bucket={n}" for n in buckets}
    assert table.read().agg(F.count("*"), F.sum("changed")).first() == (
        MIN_BUCKETS * 1_000,
        20,
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_flat_table_is_bucketed_on_first_small_upsert(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    unchanged_rows = [{"key": None}, {"key": ""}, {"key": "kept"}] * 2
    hot_key_rows = [{"key": "0"}] * 100
    large_batch = [{"key": str(key), "changed": 1} for key in range(500)]
    small_batch = [{"key": "0", "changed": 2}]
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, "key")
    table.create(
        frame(spark, unchanged_rows + hot_key_rows, VERSIONS_SCHEMA), flat=True
    )
    for batch in (large_batch, large_batch, []):
        table.upsert(frame(spark, batch, VERSIONS_SCHEMA), ["changed"])
    assert table.version() == 1 and not any(tmp_path.glob("full/*/bucket=*"))

    table.upsert(frame(spark, small_batch, VERSIONS_SCHEMA), ["changed"])
    assert len(list(tmp_path.glob("full/batch=2/bucket=*"))) == MIN_BUCKETS
    assert_same_rows(
        table.read(1), frame(spark, unchanged_rows + large_batch, VERSIONS_SCHEMA)
    )
    assert_same_rows(
        table.read(2),
        frame(spark, unchanged_rows + small_batch + large_batch[1:], VERSIONS_SCHEMA),
    )
    assert_same_rows(
        *(table.read(version, buckets=["3", "4"]).select("key") for version in (1, 2))
    )
    expected_changes = [row | {"sign": 1} for row in small_batch + large_batch[1:]] + [
        row | {"sign": -1} for row in hot_key_rows
    ]
    assert_same_rows(
        table.changes(after=0, through=2),
        frame(spark, expected_changes, "key string, changed bigint, sign int"),
    )


def test_read_after_upsert_needs_no_join_or_batch_listing(
    spark, tmp_path, monkeypatch, capsys
):
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, "key")
    table.create(
        frame(spark, [{"key": key, "changed": 0} for key in "abc"], VERSIONS_SCHEMA)
    )
    table.upsert(
        frame(spark, [{"key": "a", "changed": 1}], VERSIONS_SCHEMA), ["changed"]
    )
    monkeypatch.setattr(
        folders, "matching", lambda _, pattern: pytest.fail(f"listed {pattern}")
    )
    df = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, "key").read()
    df.explain()
    assert "Join" not in capsys.readouterr().out
    assert sorted(df.collect()) == [("a", 1), ("b", 0), ("c", 0)]


def test_legacy_table_layout_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "_BUCKETS_32").touch()
    with pytest.raises(ValueError, match="older layout"):
        KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, "key")


def test_forward_fill_propagates_values_across_range_slices(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(1_000).selectExpr(
        "id < 900 AS key", "id", "if(id IN (50, 700), id, NULL) AS value"
    )
    filled = dict(
        ordering.forward_fill(df, ["key"], ["id"], "value")
        .select("id", "value")
        .collect()
    )
    assert filled == {
        n: None if n < 50 or n >= 900 else 50 if n < 700 else 700 for n in range(1_000)
    }
