"""Tests for checks, audits and models on edge cases that are rare in the sample tables."""

from datetime import date

import pytest
from pyspark.sql.functions import col, month

from cubemill import schemas
from cubemill.models import areas, baskets, hierarchy, labour, prices
from cubemill.operators import checks, feed_audits, rolling, table_audits
from tests.builders import (
    APRIL,
    JUNE,
    MARCH,
    MAY,
    delivery,
    feed,
    frame,
    raw,
    series,
    make_raw_cell,
    values,
)


def test_min_rows_excludes_test_rows_and_passes_at_threshold(spark):
    cells = raw(
        spark,
        make_raw_cell(None),
        make_raw_cell(1, tab_code="test"),
        make_raw_cell(1, tab_code="TEST"),
    )
    checks.enforce(checks.min_rows(cells, 2))
    with pytest.raises(checks.CheckFailed, match="observed=2, threshold=3"):
        checks.enforce(checks.min_rows(cells, 3))


def test_empty_table_fails_min_rows_but_passes_other_checks(spark):
    empty_df = raw(spark)
    assert values(checks.min_rows(empty_df), "observed", "passed") == [(0, False)]
    assert (
        values(checks.check_not_null(empty_df, schemas.CODES, "cells"), "passed")
        == [True] * 4
    )
    assert values(
        checks.check_unique_key(empty_df, schemas.CELL_KEY, "cells"), "passed"
    ) == [True]


def test_null_expectation_result_counts_as_failure(spark):
    expectations = {"positive": checks.Expectation(col("value") > 0)}
    report = checks.evaluate_expectations(
        raw(spark, *series([1, 0, None])), expectations
    )
    assert values(report, "checked_rows", "failed_rows", "passed") == [(3, 2, False)]


def test_rolling_window_selects_by_member_name_and_counts_duplicates(spark):
    members = [
        (1, "time", "2026000000", "2026年"),
        (1, "time", "2025000709", "2025年7～9月期"),
        (1, "time", "2025000808", "2025年8月"),
        (1, "time", "2025000808", "2025年8月"),
        (1, "time", "2025000707", "2025年7月"),
        (1, "time", "2027000101", None),
        (2, "tab", "2", "前月比"),
    ]
    summary = rolling.summarize_windows(
        frame(spark, schemas.CATALOG_MEMBERS_SCHEMA, members), months=3
    )
    assert values(summary, *summary.columns) == [
        (1, 3, "2025000808", "2025000709", False, 1),
        (2, 0, None, None, True, 0),
    ]


def test_change_rates_are_null_after_gap_or_zero(spark):
    rates = prices.change_rates(
        raw(spark, *series([100, 110, ..., 120, 0, 5, None, 7]))
    )
    monthly_rates = [rate for _, rate in values(rates, "period", "mom_pct")]
    assert monthly_rates == [None, 10, None, -100, None, None, None]


def test_fill_gaps_interpolates_without_extrapolating(spark):
    filled = prices.fill_gaps(raw(spark, *series([None, 0, ..., None, 3, None])))
    assert values(filled, "filled_value", "is_filled") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_jump_at_threshold_is_not_flagged(spark):
    baseline = ["100.1"] * 12
    cells = raw(
        spark,
        *series([*baseline, "101.1"]),
        *series([*baseline, "101.10000001"], dataset_id=2),
    )
    assert values(table_audits.jump_outliers(cells), "dataset_id") == [2]


def test_cube_gaps_include_entirely_missing_series(spark):
    cells = raw(
        spark, *series([0, None]), *series([1, 1], area_code="a", category_code="c")
    )
    gaps = table_audits.cube_gaps(cells)
    assert values(gaps, "area_code", "category_code", month("period"), "gap_kind") == [
        ("00000", "0002", 2, "blank"),
        ("00000", "c", 1, "absent"),
        ("00000", "c", 2, "absent"),
        ("a", "0002", 1, "absent"),
        ("a", "0002", 2, "absent"),
    ]


def test_city_ranking_breaks_ties_by_area_code(spark):
    values_by_area = {
        "b": (3, "3.3"),
        "a": (7, "7.7"),
        "c": (1, 2),
        "d": (0, 1),
        "00000": (1, 9),
    }
    rows = [
        row
        for area, (base, value) in values_by_area.items()
        for row in series([base, *[...] * 11, value], area_code=area)
    ]
    ranked = areas.rank_cities_by_inflation(raw(spark, *rows), top=2)
    assert values(ranked, "city_rank", "area_code", "ranked_cities") == [
        (1, "c", 3),
        (2, "a", 3),
    ]


def test_composite_index_uses_deduplicated_positive_weights(spark):
    groups = {"0002": (100, 3), "0045": (200, 1), "0054": (999, 0), "0060": (999, None)}
    cells = raw(
        spark,
        *(
            make_raw_cell(value, category_code=code)
            for code, (value, _) in groups.items()
        ),
    )
    weight_rows = [(1, "00000", code, weight) for code, (_, weight) in groups.items()]
    weights = frame(
        spark, schemas.BASKET_WEIGHTS_SCHEMA, [weight_rows[0], *weight_rows]
    )
    composite = baskets.composite_index(cells, weights)
    assert values(composite, "group_count", "weight_sum", "composite_index") == [
        (2, 4, 125)
    ]


def test_category_closure_handles_deep_trees_orphans_and_cycles(spark):
    parents = {f"d{level}": f"d{level - 1}" if level else None for level in range(40)}
    parents |= {
        "orphan": "unlisted",
        "self": "self",
        "tail": "x",
        "x": "y",
        "y": "z",
        "z": "x",
    }
    expected = []
    for code in parents:
        path = [code]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (code, ancestor, depth, parents[ancestor] not in parents)
            for depth, ancestor in enumerate(path)
        ]

    members = [(1, "cat01", code, None, parent) for code, parent in parents.items()]
    area_members = [(1, "area", "unlisted", None, None)]
    catalog = frame(spark, schemas.CATALOG_MEMBERS_SCHEMA, members * 2 + area_members)
    closure = hierarchy.build_category_closure(catalog).drop("dataset_id")
    assert values(closure, *closure.columns) == sorted(expected)


def test_latest_unemployment_rate_is_forward_filled_without_limit(spark):
    rates = {
        "2020000202": 2.0,
        "2020000303": float("nan"),
        "2020000103": 8.0,
        "2031000101": 9.0,
    }
    rows = [("2", "00000", "000", code, rate) for code, rate in rates.items()]
    cells = raw(
        spark, *series([1, 2, 3]), *series([4], 2030), *series([5], 2030, area_code="a")
    )
    joined = labour.with_latest_unemployment(
        cells, frame(spark, schemas.LABOUR_CELLS_SCHEMA, rows * 2)
    )
    assert values(joined, "index_value", "labour_period", "unemployment_pct") == [
        (1, None, None),
        *((value, date(2020, 2, 1), 2.0) for value in (2, 3, 4)),
        (5, None, None),
    ]


def test_weighted_mean_preserves_precision_of_small_values(spark):
    weights = frame(spark, schemas.BASKET_WEIGHTS_SCHEMA, [(1, "00000", "0002", 3)])
    composite = baskets.composite_index(
        raw(spark, make_raw_cell("0.00000007")), weights
    )
    assert values(composite, "composite_index") == [7e-8]


def test_missing_month_does_not_end_stale_period(spark):
    stale_periods = table_audits.find_stale_periods(
        raw(spark, *series([1, 1, 2, None, 2, ..., 2, 1])), 3
    )
    assert values(stale_periods, "first_period", "last_period", "figures") == [
        (date(2020, 3, 1), date(2020, 7, 1), 3)
    ]


def test_period_means_are_reconciled_with_monthly_values(spark):
    published = {
        "2020000000": ("6.6", "match"),
        "2020100000": ("9.5", "match"),
        "2020000406": ("5.2", "mismatch"),
        "2021000000": ("14", "unchecked"),
    }
    rows = [
        make_raw_cell(value, time_code=code) for code, (value, _) in published.items()
    ]
    invalid_rows = [
        make_raw_cell(1, time_code=code)
        for code in ("2020000604", "2020", "0000000000")
    ]
    reconciled = table_audits.reconcile_period_means(
        raw(spark, *series(range(1, 16)), *rows, *invalid_rows)
    )
    expected = {code: verdict for code, (_, verdict) in published.items()}
    assert dict(values(reconciled, "time_code", "verdict")) == expected


def test_code_repair_requires_unique_catalog_match(spark):
    members = [(1, "area", code) for code in ("00000", "13A01", "01", "001")]
    invalid_codes = ["0", " 13a01", "1", "", "x"]
    deliveries = [
        delivery(n, "1", area_code=code) for n, code in enumerate(invalid_codes)
    ]
    catalog = frame(spark, schemas.CATALOG_MEMBERS_SCHEMA, members * 2)
    repairs = feed_audits.suggest_code_repairs(feed(spark, *deliveries), catalog)
    assert values(repairs, "code", "listed_code") == [
        (" 13a01", "13A01"),
        ("0", "00000"),
    ]


def test_unit_change_requires_majority_of_cells_in_run(spark):
    units = [
        (MARCH, None),
        (APRIL, ""),
        (APRIL, ""),
        (APRIL, "pt"),
        (MAY, "pt"),
        (JUNE, "pt"),
    ]
    deliveries = [
        delivery(n, "1", run_at, unit=unit) for n, (run_at, unit) in enumerate(units)
    ]
    changes = feed_audits.detect_unit_changes(
        feed(spark, *deliveries, *[deliveries[3]] * 5)
    )
    assert values(changes, "run_at", "old_unit", "new_unit") == [(MAY, None, "pt")]
