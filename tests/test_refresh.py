from datetime import date

import pytest

from cubemill.models.views import STAGED_CELLS
from cubemill.operators.checks import CheckFailed
from cubemill.plans.refresh import (
    REFRESH_PROBLEMS,
    QualityGateFailed,
    RefreshReport,
    refresh,
    refresh_and_publish,
    process_backlog,
)
from cubemill.warehouse import KeyedTable
from tests.builders import (
    APRIL,
    FEBRUARY_CODE,
    JANUARY_CODE,
    JULY,
    JUNE,
    MARCH,
    MAY,
    cell,
    raw,
    responses,
    run,
    make_raw_cell,
    values,
)


def test_latest_run_per_dataset_loads_atomically(spark, warehouse):
    december = "2025001212"
    out_of_scope = [
        cell("0", tab="2"),
        cell("0", area="40A01"),
        cell("0", time=december),
    ]
    landed = [
        *run([cell("1")], run_at=APRIL),
        *run(
            [cell("2"), *out_of_scope],
            [cell("3"), cell("***", time=FEBRUARY_CODE)],
            months=[december, JANUARY_CODE, FEBRUARY_CODE],
        ),
        *run([cell("4")], dataset_id=2, months=[JANUARY_CODE]),
        *run([cell("5")], dataset_id=3, run_at=APRIL),
        *run([cell("5")], [cell("6")], dataset_id=3)[:-1],
        *run([cell("7"), cell("7", tab="2", area=None)], dataset_id=4),
        *run([cell("8")], dataset_id=5, months=[]),
        *run([cell("9")], dataset_id=6)[1:],
    ]
    report = refresh(warehouse, responses(spark, *landed, *landed), window_months=2)

    assert values(
        warehouse.raw_cells().read(), "dataset_id", "value_raw", "loaded_at"
    ) == [
        (1, "***", MAY),
        (1, "3", MAY),
        (2, "4", MAY),
    ]
    assert report == RefreshReport(
        loaded_runs=2,
        failed_runs=4,
        short_windows=1,
        fetched_cells=7,
        written_rows=3,
        missing_values=1,
    )
    assert values(warehouse.read(REFRESH_PROBLEMS), "dataset_id", "outcome") == [
        (2, "loaded"),
        (3, "incomplete_chain"),
        (4, "null_code"),
        (5, "no_months"),
        (6, "no_metadata"),
    ]


def test_failed_quality_gate_keeps_loaded_rows_and_skips_publish(spark, warehouse):
    warehouse.raw_cells().append(raw(spark, make_raw_cell(0, tab_code="TEST")))
    landed = responses(spark, *run([cell("***")]))
    with pytest.raises(QualityGateFailed, match="observed=1, threshold=2"):
        refresh_and_publish(warehouse, landed, min_rows=2)
    assert warehouse.raw_cells().read().count() == 2
    assert not warehouse.exists(STAGED_CELLS)

    staged = refresh_and_publish(warehouse, landed, min_rows=1)
    january = date(2026, 1, 1)
    assert values(staged, "tab_code", "period") == [("1", january), ("TEST", january)]


def test_not_null_violation_fails_job_after_publish(spark, warehouse):
    warehouse.raw_cells().append(raw(spark, make_raw_cell(1, loaded_at=None)))
    with pytest.raises(CheckFailed, match="column_name=loaded_at"):
        refresh_and_publish(warehouse, responses(spark), min_rows=1)
    assert warehouse.exists(STAGED_CELLS)


def test_backlog_recovers_from_crash_between_table_and_ledger_writes(
    spark, warehouse, monkeypatch
):
    table = warehouse.raw_cells()
    table.append(raw(spark, make_raw_cell(0, time_code=FEBRUARY_CODE, loaded_at=JULY)))
    landed = responses(
        spark,
        *run([cell("1"), cell("-", time=FEBRUARY_CODE), cell("2")], run_at=APRIL),
        *run([cell("3")], run_at=MAY),
        *run([cell("4")], run_at=JUNE)[1:],
    )

    def failing_append(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "append", failing_append)
        process_backlog(warehouse, landed, until=APRIL)
    assert values(table.read(), "value_raw") == ["-", "2"]

    ledger = process_backlog(warehouse, landed).drop("dataset_id")
    expected = [
        (APRIL, "loaded", 3, 2, 1),
        (MAY, "loaded", 1, 1, 0),
        (JUNE, "no_metadata", None, None, None),
    ]
    assert values(ledger, *ledger.columns) == expected
    assert values(table.read(), "value_raw", "loaded_at") == [("-", APRIL), ("3", MAY)]

    versions = table.versions()
    assert values(process_backlog(warehouse, landed), *ledger.columns) == expected
    assert table.versions() == versions


def test_late_arriving_run_does_not_overwrite_newer_run(spark, warehouse):
    newer_run = run([cell("new")], run_at=MAY)
    late_run = run([cell("old"), cell("only here", time=FEBRUARY_CODE)], run_at=MARCH)
    process_backlog(warehouse, responses(spark, *newer_run))
    process_backlog(warehouse, responses(spark, *newer_run, *late_run))
    assert values(warehouse.raw_cells().read(), "value_raw") == ["new", "only here"]
