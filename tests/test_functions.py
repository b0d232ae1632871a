import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, timestamp_seconds

from cubemill.functions import timecodes
from cubemill.functions.arrays import array_median, standardise
from cubemill.functions.idsets import id_block, id_count, id_mask
from cubemill.functions.numbers import finite_or_null, try_parse_decimal
from cubemill.scope import CAPITAL_AREA_CODES, FULL_LOAD_ROWS, PRICE_INDEX, Scope
from tests.builders import delivery, feed, frame, values


def evaluate_expression(spark, expression, inputs, column_type="string"):
    df = frame(spark, f"x {column_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression).collect()]


def test_try_parse_decimal_parses_numeric_strings(spark):
    cases = {
        "128.2": "128.2",
        "-0.3": "-0.3",
        "+5": "5",
        ".5": "0.5",
        "5.": "5",
        "1192e-1": "119.2",
        "\t1.5 \r\n": "1.5",
        "0.123456785": "0.12345679",
        "-0.123456785": "-0.12345679",
        "5e-9": "0.00000001",
        "0e99": "0",
        "1e-999999999": "0",
        "0" * 60 + "7": "7",
        "9" * 20: "9" * 20,
    }
    parsed = evaluate_expression(spark, try_parse_decimal(col("x")), cases)
    assert parsed == [Decimal(number) for number in cases.values()]


def test_try_parse_decimal_returns_null_for_invalid_input(spark):
    non_numeric = [
        "***",
        "-",
        "",
        " ",
        None,
        "NaN",
        "inf",
        ".",
        "e5",
        "1e",
        "1,234",
        "1d",
        "1 2",
    ]
    unsupported = ["１２", "1.5　", "1.5 ", "1.5\x85", "0x10"]
    too_large = ["1e40", "1" + "0" * 20, "9" * 20 + ".999999995", "1e999999999999"]
    assert set(
        evaluate_expression(
            spark, try_parse_decimal(col("x")), non_numeric + unsupported + too_large
        )
    ) == {None}


@settings(max_examples=15, deadline=None, database=None)
@given(
    texts=st.lists(st.text("0123456789.+-e ", max_size=7), min_size=30, max_size=100)
)
def test_try_parse_decimal_matches_python_decimal(spark, texts):
    def parse_in_python(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        number = Decimal(text)
        context = Context(prec=60, rounding=ROUND_HALF_UP)
        return (
            context.quantize(number, Decimal("1e-8")) if abs(number) < 10**20 else None
        )

    assert evaluate_expression(spark, try_parse_decimal(col("x")), texts) == [
        parse_in_python(text) for text in texts
    ]


def test_non_finite_doubles_become_null(spark):
    doubles = [1.5, 0.0, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate_expression(spark, finite_or_null("x"), doubles, "double") == [
        1.5,
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_parses_time_codes(spark):
    # Map each time code to its expected (period, staged_period).
    cases = {
        "2026000505": (date(2026, 5, 1), date(2026, 5, 1)),
        "0001000101": (date(1, 1, 1), date(1, 1, 1)),
        "9999001212": (date(9999, 12, 1), date(9999, 12, 1)),
        "2025000709": (None, date(2025, 7, 1)),
        "2026000505\n": (None, date(2026, 5, 1)),
        "2026\n月05": (None, date(2026, 5, 1)),
        **dict.fromkeys(
            ["2025000000", "2025001313", "0000000101", "+025000101"], (None, None)
        ),
        **dict.fromkeys(["２０２６000202", "2025", "", None], (None, None)),
    }
    periods = struct(timecodes.period("x"), timecodes.staged_period("x"))
    assert evaluate_expression(spark, periods, cases) == list(cases.values())


def test_utc_month_ignores_session_time_zone(spark):
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    last_hour = int(datetime(2026, 4, 30, 23).timestamp())
    month = timecodes.utc_month(timestamp_seconds(col("x")))
    months = evaluate_expression(tokyo_session, month, [last_hour, -1], "bigint")
    assert months == [date(2026, 4, 1), date(1969, 12, 1)]


def test_array_median_is_exact(spark):
    epsilon = Decimal("0.00000001")
    arrays = [[], [Decimal(3), Decimal(1), Decimal(2)], [epsilon, 2 * epsilon]]
    medians = evaluate_expression(
        spark, array_median(col("x")), arrays, "array<decimal(28,8)>"
    )
    assert medians == [None, 2, Decimal("0.000000015")]


def test_standardise_handles_varying_and_constant_arrays(spark):
    arrays = [[1.0, 3.0], [2.0, 2.0]]
    varying, constant = evaluate_expression(
        spark, standardise(col("x")), arrays, "array<double>"
    )
    assert varying == pytest.approx([-(0.5**0.5), 0.5**0.5])
    assert constant == [None, None]


def test_id_bitmasks_count_distinct_ids(spark):
    ids = [0, 0, 1, 63, 63, 64, 127, -1, -64, -65, 2**63 - 1, -(2**63)]
    df = frame(spark, "feed_id bigint", [(feed_id,) for feed_id in ids])
    masks = df.groupBy(id_block()).agg(id_mask().alias("ids"))
    assert masks.agg(id_count("ids")).first()[0] == len(set(ids))


def test_price_index_scope_filters_cells(spark):
    assert (len(CAPITAL_AREA_CODES), FULL_LOAD_ROWS) == (47, 28_800)
    cells = feed(
        spark,
        delivery(1, "1"),
        delivery(2, "1", area_code="40A02"),
        delivery(3, "1", area_code="40A01"),
        delivery(4, "1", category_code="2"),
        delivery(5, "1", tab_code=None),
    )
    assert values(cells.filter(PRICE_INDEX.keeps()), "feed_id") == [1, 2]
    assert cells.filter(Scope().keeps()).count() == 5
    assert cells.filter(Scope(areas=[]).keeps()).count() == 0
