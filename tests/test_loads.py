"""Test feed loads, table maintenance and incremental builds."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cubemill import schemas
from cubemill.models import views
from cubemill.operators.checks import CheckFailed
from cubemill.plans import builds, loads, upkeep
from cubemill.warehouse import KeyedTable
from tests.builders import (
    JUNE,
    MARCH,
    delivery,
    feed,
    frame,
    raw,
    response,
    responses,
    series,
    make_raw_cell,
    values,
)


def test_repeated_bootstrap_does_not_duplicate_rows_or_revert_upserts(spark, warehouse):
    existing = raw(spark, make_raw_cell(1), make_raw_cell(2, dataset_id=2))
    loads.bootstrap(warehouse, existing)
    loads.upsert_cells(warehouse, feed(spark, delivery(1, "3")))
    assert values(loads.bootstrap(warehouse, existing).read(), "value") == [2, 3]


def test_reload_with_later_load_time_updates_loaded_at(spark, warehouse):
    for load_time in (MARCH, JUNE):
        loads.load_runs(warehouse, feed(spark, delivery(1, "3")), load_time)
        assert values(warehouse.raw_cells().read(), "value", "loaded_at") == [
            (3, load_time)
        ]


def test_null_code_rejects_entire_run(spark, warehouse):
    cells = feed(
        spark,
        delivery(1, "1"),
        delivery(2, "2"),
        delivery(3, "3", JUNE),
        delivery(4, "4", JUNE, area_code=None),
    )
    assert loads.load_runs(warehouse, cells) == loads.RunsReport(
        written_rows=1, rejected_runs=1
    )
    assert values(warehouse.raw_cells().read(), "value") == [2]
    assert values(warehouse.read(loads.REJECTED_RUNS), "run_at") == [JUNE]


def test_backfill_loads_only_months_in_range(spark, warehouse):
    codes = [
        "2018001212",
        "2019000101",
        "2019000103",
        "2020000000",
        "2020000202",
        "2020000303",
    ]
    cells = feed(
        spark, *(delivery(n, "1", time_code=code) for n, code in enumerate(codes))
    )
    assert loads.backfill(warehouse, cells, date(2019, 1, 1), date(2020, 2, 1)) == 2
    assert values(warehouse.raw_cells().read(), "time_code") == [
        "2019000101",
        "2020000202",
    ]
    with pytest.raises(ValueError, match="after the last"):
        loads.backfill(warehouse, cells, date(2020, 2, 1), date(2019, 1, 1))


def test_every_cell_is_accepted_or_quarantined_once(spark, warehouse):
    rows = [
        delivery(1, "1"),
        delivery(2, "***"),
        delivery(3, "3", tab_code=None, time_code="2026"),
        delivery(4, "4", time_code="2026000103", area_code="nowhere"),
        delivery(5, "5", area_code="00000 "),
        delivery(6, "6", MARCH),
    ]
    areas = frame(spark, schemas.SURVEY_AREAS_SCHEMA, [("00000", "Everywhere", None)])
    for _ in range(2):
        report = loads.load_with_quarantine(warehouse, feed(spark, *rows, *rows), areas)
    assert report == loads.QuarantineReport(
        accepted_cells=2, rejected_cells=4, written_rows=1
    )
    assert values(warehouse.raw_cells().read(), "value_raw") == ["***"]
    assert values(loads.quarantine(warehouse).read(), "feed_id", "reason") == [
        (1, "superseded"),
        (3, "null_code"),
        (4, "not_monthly"),
        (5, "unknown_area"),
    ]


def test_labour_load_nulls_invalid_values_and_rejects_key_conflicts(spark, warehouse):
    observations = [2.000000005, float("nan"), float("inf"), 1e30, None]
    rows = [
        ("2", str(area), "000", "2025000101", value)
        for area, value in enumerate(observations)
    ]
    for _ in range(2):
        loads.load_labour(
            warehouse, frame(spark, schemas.LABOUR_CELLS_SCHEMA, rows + rows)
        )
    staged = views.stage_labour(warehouse)
    assert values(staged, "labour_value") == [None] * 4 + [Decimal("2.00000001")]

    conflicting = frame(
        spark, schemas.LABOUR_CELLS_SCHEMA, [rows[0], (*rows[0][:4], 3.0)]
    )
    with pytest.raises(CheckFailed, match="repeated key"):
        loads.load_labour(warehouse, conflicting)


def test_purge_deletes_only_rows_with_exact_test_code(spark, warehouse):
    table = warehouse.raw_cells()
    table.append(
        raw(
            spark,
            *(make_raw_cell(1, tab_code=code) for code in ("TEST", "test", "TEST ")),
        )
    )
    assert upkeep.purge_test_rows(warehouse) == 1
    assert values(table.read(), "tab_code") == ["TEST ", "test"]


def test_archive_old_months_recovers_from_failure_after_archive_write(
    spark, warehouse, monkeypatch
):
    live = warehouse.raw_cells()
    archive = warehouse.raw_cells(upkeep.ARCHIVED_CELLS)
    retained_rows = [
        *series([5], dataset_id=2),
        *series([6], tab_code="TEST"),
        make_raw_cell(7, time_code=""),
    ]
    live.append(raw(spark, *series([1, 2, 3, ..., 4]), *retained_rows))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "replace", raise_interrupted)
        upkeep.archive_old_months(warehouse, months=2)
    assert (live.read().count(), archive.read().count()) == (7, 2)

    assert upkeep.archive_old_months(warehouse, months=2) == 2
    assert upkeep.archive_old_months(warehouse, months=2) == 0
    assert values(live.read(), "value") == [3, 4, 5, 6, 7]
    assert values(archive.read(), "value") == [1, 2]


def test_archived_responses_round_trip(spark, warehouse):
    # Synthetic response bodies that cover JSON Lines edge cases.
    bodies = [None, "", "null", '{"cut": "off', "a\nb\r\nc d\x00", '\\u6708 "月" 🙂']
    timestamp = datetime(2026, 5, 31, 23, 59, 59, 999_999)
    rows = [
        response(body, timestamp, attempt=attempt)
        for attempt, body in enumerate(bodies)
    ]
    upkeep.archive_responses(warehouse, responses(spark, *rows[:3]))
    archive = upkeep.archive_responses(
        warehouse, responses(spark, *rows[1:], *rows[1:])
    ).read()
    assert values(archive, *archive.columns) == values(
        responses(spark, *rows), *archive.columns
    )


@pytest.mark.parametrize(
    "make_mart, after_revision",
    [(builds.change_rate_mart, [202012, 202101, 202112]), (builds.annual_mart, [2020])],
)
def test_mart_update_rebuilds_only_affected_partitions(
    spark, warehouse, make_mart, after_revision
):
    table, mart = warehouse.raw_cells(), make_mart()
    rows = (
        row
        for dataset in range(3)
        for row in series(range(100, 125), dataset_id=dataset)
    )
    table.append(raw(spark, *rows))
    assert len({bucket for _, bucket in mart.update(warehouse)}) > 1
    before = mart.table(warehouse).versions()
    assert mart.update(warehouse) == []

    # The revision has an older timestamp than the existing rows.
    loads.upsert_cells(
        warehouse, feed(spark, delivery(1, "50", MARCH, time_code="2020001212"))
    )
    rewritten = mart.update(warehouse)
    assert rewritten == [(period, rewritten[0][1]) for period in after_revision]
    assert (
        sorted(dict(mart.table(warehouse).versions().items() - before.items()))
        == rewritten
    )

    table.delete(col("time_code") == "2022000101")
    mart.update(warehouse)
    rebuilt = mart.model(table.read())
    assert values(mart.read(warehouse), *rebuilt.columns) == values(
        rebuilt, *rebuilt.columns
    )
