"""Value-level tests for column expressions. The malformed input strings are synthetic."""

import csv
import math
import uuid
from datetime import date, datetime, timezone
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, lit, sha2

from shelflake.functions import exact, geometry, parsing, text, utc
from shelflake.functions.columns import (
    evaluate_once,
    first_matching_label,
    alias_columns,
)
from shelflake.functions.missing import NA_VALUES, is_missing, null_if_missing
from shelflake.schemas import DOUBLE, STRING, build_schema
from tests.rows import at, format_csv_record, frame

VALUE_COLUMN = "value"


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over the `value` column maps each input to its expected output."""

    def assert_expression(
        expression, expected: dict, type_name: str = "string"
    ) -> None:
        df = frame(
            spark,
            [{VALUE_COLUMN: value} for value in expected],
            f"{VALUE_COLUMN} {type_name}",
        )
        assert (
            dict(zip(expected, df.select(expression).toArrow()[0].to_pylist()))
            == expected
        )

    return assert_expression


def unreadable(*values: str) -> dict:
    return dict.fromkeys((None, "", *values))


def test_parse_decimal_accepts_only_plain_notation(check):
    valid = {"2.49": 2.49, " -2.49 ": -2.49, "+7": 7.0, "007.50": 7.5}
    invalid = unreadable(
        "2,49", ".5", "5.", "1e3", "2d", "NaN", "Infinity", "\t5", "5\n", "- 5", "٣"
    )
    check(parsing.parse_decimal(col(VALUE_COLUMN)), valid | invalid)


def test_parse_whole_accepts_only_64_bit_integers(check):
    valid = {
        " 12 ": 12,
        "-0": 0,
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    check(
        parsing.parse_whole(col(VALUE_COLUMN)),
        valid | unreadable("1.0", "12 pcs", "\t5", str(2**63)),
    )


def test_parse_price_strips_all_dollar_signs(check):
    valid = {"$4.50": 4.5, " 4.5 ": 4.5, "$ 4$.5": 4.5, "-$1": -1.0}
    check(
        parsing.parse_price(col(VALUE_COLUMN)),
        valid | unreadable("$", "$1,234.5", "ask", "€4"),
    )


def test_parse_percent_does_not_rescale_and_accepts_numeric_input(check):
    check(
        parsing.parse_percent(col(VALUE_COLUMN)),
        {"1.96%": 1.96, "1.96": 1.96, " -2 % ": -2.0} | unreadable("<1%"),
    )
    check(
        parsing.parse_percent(col(VALUE_COLUMN)),
        {1.96: 1.96, 0.0001: 0.0001, 1e7: 1e7, None: None},
        "double",
    )


def test_parse_boolean_accepts_only_true_and_false(check):
    valid = {"True": True, "tRUE": True, "False": False, "FALSE": False}
    check(
        parsing.parse_boolean(col(VALUE_COLUMN)),
        valid | unreadable("yes", "1", " True", "true\n", "falſe"),
    )


def test_parse_date_requires_valid_date_and_exact_format(check):
    valid = {
        "8/16/2024": date(2024, 8, 16),
        "02/29/2024": date(2024, 2, 29),
        "0999-08-06": date(999, 8, 6),
    }
    invalid = unreadable(
        "2/29/2025",
        "16/8/2024",
        "0/1/2024",
        "8/16/24",
        "2024-8-16",
        "2024-08",
        " 2024-08-16",
    )
    check(parsing.parse_date(col(VALUE_COLUMN)), valid | invalid)


def test_timestamps_parse_as_utc_even_in_session_timezone_dst_gap(check):
    valid = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc),
        "3/1/2026 0:05": at(minutes=5),
        "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
    }
    invalid = unreadable(
        "2026-03-01", "2026-03-01 24:00:00", "2026-02-30 10:00:00", "3/1/2026 0:05:00"
    )
    check(
        parsing.parse_moment(col(VALUE_COLUMN)),
        valid | invalid | unreadable("3/1/2026 1:60", "noon"),
    )


def test_na_values_require_exact_match(check):
    missing = (None, "", *NA_VALUES)
    present = (" ", "na", "NA ", "none", "0")
    check(
        is_missing(build_schema(value=STRING)[0]),
        dict.fromkeys(missing, True) | dict.fromkeys(present, False),
    )
    check(
        null_if_missing(VALUE_COLUMN),
        dict.fromkeys(missing) | {value: value for value in present},
    )


def test_non_finite_numbers_are_missing(check):
    expected = dict.fromkeys([None, math.nan, math.inf, -math.inf], True) | {
        0.0: False,
        -1e308: False,
    }
    check(is_missing(build_schema(value=DOUBLE)[0]), expected, "double")


def test_normalise_name_collapses_whitespace_and_capitalises_words(check):
    expected = {
        " fresh\t\r\nPRODUCE ": "Fresh Produce",
        "Oils & Fats": "Oils & Fats",
        "éPICERIE fine": "Épicerie Fine",
        "ready-MEALS (COLD)": "Ready-meals (cold)",
        "dry\u00a0GOODS": "Dry\u00a0goods",
    }
    check(text.normalise_name(col(VALUE_COLUMN)), expected | unreadable(" \t"))


def test_file_name_returns_last_path_segment(check):
    check(
        text.file_name(VALUE_COLUMN),
        {"a/b c/d.csv": "d.csv", "d.csv": "d.csv", "a/": "", "a\\b.csv": "a\\b.csv"},
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_csv_record_round_trips_csv_writer_output(check, quoting):
    rng = Random(3)
    rows = [
        ["".join(rng.choices('a ,"\\\né', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(400)
    ]
    rows.append(['said "so", ' * 50_000, ""])
    check(
        text.split_csv_record(col(VALUE_COLUMN)),
        {format_csv_record(fields, quoting): fields for fields in rows},
    )


def test_has_unclosed_quote_recognises_opening_quote_only_at_field_start(check):
    expected = {
        'a,"b': True,
        '"a""': True,
        '"a,b","': True,
        'a,"b"': False,
        '12" pizza,3': False,
        "": False,
    }
    check(text.has_unclosed_quote(col(VALUE_COLUMN)), expected)


def test_deterministic_uuids_are_valid_unique_and_stable(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        (None, None),
    ]
    ids_df = frame(
        spark, [{"x": x, "y": y} for x, y in pairs], "x string, y string"
    ).select(text.deterministic_uuid("x", "y"))
    ids = [row[0] for row in ids_df.collect()]
    assert len(set(ids)) == len(pairs)
    assert all(
        str(uuid.UUID(row_id)) == row_id and uuid.UUID(row_id).version == 8
        for row_id in ids
    )
    assert {row[0] for row in ids_df.repartition(3).collect()} == set(ids)


def test_fingerprints_differ_when_values_move_between_columns(spark):
    pairs = [("a", "b"), ("b", "a"), ("ab", None), (None, "ab"), (None, None)]
    df = frame(spark, [{"x": x, "y": y} for x, y in pairs * 2], "x string, y string")
    hash_parts = {
        part
        for (key,) in df.select(text.fingerprint("x", "y")).collect()
        for part in key
    }
    assert len(hash_parts) == 2 * len(pairs)


def test_date_month_and_hour_are_computed_in_utc(check):
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc)
    check(
        utc.to_utc_date(VALUE_COLUMN),
        {at(): date(2026, 3, 1), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    check(
        utc.format_utc_month(VALUE_COLUMN),
        {at(): "2026-03", at(microseconds=-1): "2026-02", None: None},
        "timestamp",
    )
    check(
        utc.truncate_to_utc_hour(VALUE_COLUMN),
        {at(minutes=59): at(), at(seconds=-1): at(hours=-1)},
        "timestamp",
    )


def test_gap_exceeds_hours_is_false_at_exact_threshold(check):
    expected = {at(hours=24): False, at(hours=24, microseconds=1): True, None: None}
    check(utc.gap_exceeds_hours(VALUE_COLUMN, lit(at()), 24), expected, "timestamp")


def test_ratios_round_half_to_even(check):
    check(
        exact.rounded_ratio(VALUE_COLUMN, "1000"),
        {125: 0.12, 2665: 2.66, 2675: 2.68, -1015: -1.02, 1: 0.0},
        "bigint",
    )
    check(
        exact.rounded_ratio("265", VALUE_COLUMN, places=1),
        {4: 66.2, 0: None, None: None},
        "bigint",
    )


def test_rounded_decimal_means_match_exact_fraction_arithmetic(spark):
    rng = Random(5)
    groups = [
        [Fraction(rng.randint(-999, 99_999), denominator) for _ in range(2)]
        for denominator in (100, 1000) * 300
    ]
    rows = [
        {"key": key, VALUE_COLUMN: float(value)}
        for key, values in enumerate(groups)
        for value in values * 7
    ]
    grouped = frame(spark, rows, "key int, value double").repartition(5).groupBy("key")
    means_df = grouped.agg(*alias_columns(total=exact.exact_sum(VALUE_COLUMN))).select(
        "key", exact.divide_and_round_to_cents("total", "14")
    )
    assert dict(means_df.collect()) == {
        key: float(round(sum(values) / 2, 2)) for key, values in enumerate(groups)
    }


def test_exact_sum_preserves_cents_after_retracting_large_value(spark):
    rows = [
        {VALUE_COLUMN: 0.07, "sign": 1},
        {VALUE_COLUMN: 1e22, "sign": 1},
        {VALUE_COLUMN: 1e22, "sign": -1},
    ]
    partial_sums_df = (
        frame(spark, rows, "value double, sign int")
        .groupBy("sign")
        .agg(*alias_columns(total=exact.exact_sum(VALUE_COLUMN, "sign")))
    )
    assert (
        partial_sums_df.agg(*alias_columns(total=exact.merge_exact_sums("total")))
        .select(exact.exact_sum_to_double("total"))
        .first()[0]
        == 0.07
    )


def test_argmin_distance_breaks_ties_by_lowest_index(check):
    distances = geometry.distances_to_fixed_centres(
        [VALUE_COLUMN], [[2.0], [0.0], [2.0]]
    )
    check(
        geometry.argmin_distance(distances),
        {1.0: 0, 0.9: 1, 5.0: 0, None: None},
        "double",
    )


def test_first_matching_label_checks_conditions_in_order(check):
    label = first_matching_label(
        {"big": col(VALUE_COLUMN) > 9, "positive": col(VALUE_COLUMN) > 0},
        otherwise="other",
    )
    check(label, {10: "big", 1: "positive", 0: "other", None: "other"}, "int")


def test_evaluate_once_prevents_inlining_expression_into_filter(spark, capsys):
    df = evaluate_once(
        spark.range(20), digest=sha2(col("id").cast("string"), 256), id=col("id") + 1
    )
    df.filter("digest > '8' OR digest < '2'").explain()
    assert capsys.readouterr().out.count("sha2") == 1
    assert (df.columns, df.count(), df.first().id) == (["id", "digest"], 20, 1)
