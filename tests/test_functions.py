from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from shelftick.functions import documents, numbers, text, times
from shelftick.operators.frames import create_report_df


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_report_df(spark, [{"x": value} for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_has_text_treats_only_unicode_whitespace_as_blank(spark):
    blank = [None, "", " \t\r\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}", "\x85"]
    non_blank = ["a", " a", "~", "é", "\N{ZERO WIDTH SPACE}", "\x00", "\n."]
    assert evaluate_expression(spark, text.has_text("x"), blank) == [False] * len(blank)
    assert evaluate_expression(spark, text.has_text("x"), non_blank) == [True] * len(
        non_blank
    )


def test_text_normalization_ignores_case_order_duplicates_and_separators(spark):
    titles = ["Pro-Max 15", "max,15;PRO pro", "Größe", "\N{KELVIN SIGN}İT", "搅拌机"]
    assert evaluate_expression(spark, text.wording("x"), titles) == [
        "15 max pro",
        "15 max pro",
        "e gr",
        "ki t",
        "",
    ]


def test_digest_avoids_concatenation_collisions(spark):
    pairs = [("ab", "c"), ("a", "bc"), ("", "abc"), ("1:a", "c"), ("a", None)]
    digests_df = spark.createDataFrame(pairs, "a string, b string").select(
        text.digest("a", "b")
    )
    *digests, null_digest = [value for (value,) in digests_df.collect()]
    assert len(set(digests)) == 4
    assert null_digest is None


@pytest.mark.parametrize("value", ["it's", "back\\slash", "\\'; --", "line\nfeed"])
def test_sql_text_round_trips_special_characters(spark, value):
    assert spark.range(1).select(F.expr(text.sql_text(value))).first()[0] == value


def test_parse_amount(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " 1.2e3 ": Decimal("1200"),
        "1e-999999999": Decimal(0),
        "0e999": Decimal(0),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "1e999999999", "1,299", "1_0", "NaN", "", "١٢", None]
        ),
    }
    parsed = evaluate_expression(
        spark, numbers.parse_amount("x", "decimal(10,2)"), expected
    )
    assert parsed == list(expected.values())


def test_percent_change_rounds_exactly(spark):
    pairs = [
        (20001, 20000),
        (19999, 20000),
        (1, 3),
        (2, -3),
        (9_999_999_999, 1),
        (7, 7),
    ]
    df = spark.createDataFrame([*pairs, (5, 0)], "new bigint, old bigint")
    changes_df = df.select(numbers.percent_change("new", "old", precision=15, scale=2))
    exact = [Decimal(100 * (new - old)) / old for new, old in pairs]
    rounded = [change.quantize(Decimal("0.01"), ROUND_HALF_UP) for change in exact]
    assert [change for (change,) in changes_df.collect()] == [*rounded, 0]


def test_parse_iso_time_converts_to_utc(spark):
    expected = {
        "2025-09-28T03:10:00.250Z": datetime(2025, 9, 28, 3, 10, 0, 250000),
        "2025-09-28T03:10+02:00": datetime(2025, 9, 28, 1, 10),
        "2025-09-28 03:10:00-0130": datetime(2025, 9, 28, 4, 40),
        "2025-09-28T03:10": datetime(2025, 9, 28, 3, 10),
        "2025-09-28": datetime(2025, 9, 28),
        **dict.fromkeys(["2025-02-30T10:00:00Z", "2025", "10:00", "now", None]),
    }
    assert evaluate_expression(spark, times.parse_iso_time("x"), expected) == list(
        expected.values()
    )


def test_timestamp_literal_converts_to_utc_and_floor_time_handles_pre_epoch(spark):
    tz_aware = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=3)))
    assert spark.range(1).select(times.timestamp_literal(tz_aware)).first()[
        0
    ] == datetime(2024, 12, 31, 23)
    pre_epoch = [datetime(1969, 12, 31, 23, 59, 59, 5)]
    floored = evaluate_expression(
        spark, times.floor_time("x", 900), pre_epoch, "timestamp_ntz"
    )
    assert floored == [datetime(1969, 12, 31, 23, 45)]


def test_json_type_mismatch_nulls_field_and_syntax_error_nulls_object(spark):
    # The malformed documents are synthetic test data.
    payloads = [
        '{"a": "x", "b": 2}',
        '{"b": 1, "b": 2}',
        '{"b": 2} x',
        '{"b": 2},{}',
        '{"b": 2,}',
    ]
    df = create_report_df(spark, [{"x": value} for value in payloads], "x string")
    parsed_df = documents.with_parsed_json(
        df, "x", "a array<int>, b int", "found"
    ).select("found")
    assert [parsed for (parsed,) in parsed_df.collect()] == [
        (None, 2),
        (None, 2),
        None,
        None,
        None,
    ]
