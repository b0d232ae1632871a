import pytest

from cubemill.cli import main
from cubemill.plans.refresh import QualityGateFailed, RunsFailed
from cubemill.plans.verdict import refresh_and_validate
from tests.builders import (
    APRIL,
    JULY,
    JUNE,
    MAY,
    cell,
    raw,
    responses,
    run,
    make_raw_cell,
    values,
)


def test_stale_datasets_are_reported_and_reload_only_updates_load_time(
    spark, warehouse
):
    table = warehouse.raw_cells()
    existing_rows = [
        make_raw_cell(7, dataset_id=2, loaded_at=APRIL),
        make_raw_cell(0, tab_code="TEST", loaded_at=JULY),
    ]
    table.append(raw(spark, *existing_rows))
    landed = [
        *run([cell("1")]),
        *run([cell("2")], dataset_id=2, run_at=APRIL),
        *run([cell("3")], [cell("4")], dataset_id=2)[:-1],
        *run([cell("5")], dataset_id=3)[1:],
    ]
    duplicated_df = responses(spark, *landed, *landed)
    data_columns = table.read().drop("loaded_at").columns

    refresh_and_validate(warehouse, duplicated_df, JUNE)
    first_load_rows = values(table.read(), *data_columns)
    verdict = refresh_and_validate(warehouse, duplicated_df, JULY)

    assert values(table.read(), *data_columns) == first_load_rows
    assert values(verdict.datasets, *verdict.datasets.columns) == [
        (1, MAY, None, 1, 1, JULY, "extract_failed"),
        (2, MAY, "incomplete_chain", 1, 0, APRIL, "extract_failed"),
        (3, MAY, "no_metadata", 0, 0, None, "extract_failed"),
    ]
    with pytest.raises(RunsFailed, match="1 with incomplete_chain, such as dataset 2"):
        verdict.enforce()


def test_quality_gate_fails_on_empty_input(spark, warehouse):
    verdict = refresh_and_validate(warehouse, responses(spark), JULY, min_rows=1)
    assert (verdict.job_state, verdict.datasets.count()) == ("gate_failed", 0)
    with pytest.raises(QualityGateFailed, match="only 0 rows"):
        verdict.enforce()


def test_cli_logs_failure_reason_and_exits_zero_only_on_success(
    spark, tmp_path, caplog
):
    responses(spark, *run([cell("1")])).write.parquet(str(tmp_path / "landing"))
    command = ["verdict", "--warehouse", str(tmp_path), "--prefix", "verdict_"]
    command += ["--landing", str(tmp_path / "landing")]
    assert main(command) == 1
    assert "gate_failed" in caplog.text
    assert main([*command, "--min-rows", "1", "--load-time", JULY.isoformat()]) == 0
    report = spark.table("verdict_raw.refresh_verdict")
    assert values(report, "last_loaded_at", "job_state") == [(JULY, "succeeded")]
