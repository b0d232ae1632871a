from cubemill import cli
from cubemill.cli import main
from tests.builders import (
    JULY,
    cell,
    response,
    responses,
    run,
    make_status_body,
    values,
)


def test_builds_marts_from_landed_responses_and_exits_nonzero_below_min_rows(
    spark, tmp_path
):
    responses(spark, *run([cell("101.5")])).write.parquet(
        str(tmp_path / "landing" / "first")
    )
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "it's here"),
        "--prefix",
        "command_line_",
    ]
    refresh_args = ["refresh", *warehouse_args, "--landing", str(tmp_path / "landing")]
    assert main(refresh_args) == 1
    assert main([*refresh_args, "--min-rows", "1"]) == 0
    assert main(["marts", *warehouse_args]) == 0
    assert values(spark.table("command_line_marts.annual_index"), "mean_index") == [
        101.5
    ]


def test_refresh_loads_valid_runs_then_exits_nonzero_on_failed_run(spark, tmp_path):
    error_response = response(
        make_status_body(100), endpoint="getMetaInfo", dataset_id=2
    )
    responses(spark, *run([cell("1")]), error_response).write.parquet(
        str(tmp_path / "landing")
    )
    refresh_args = [
        "refresh",
        "--warehouse",
        str(tmp_path),
        "--prefix",
        "refused_",
        "--min-rows",
        "1",
    ]
    refresh_args += ["--landing", str(tmp_path / "landing")]
    assert main([*refresh_args, "--load-time", JULY.isoformat()]) == 1
    assert values(spark.table("refused_staging.cells"), "dataset_id", "loaded_at") == [
        (1, JULY)
    ]
    assert main([*refresh_args, "--max-failed-runs", "1"]) == 0


def test_extract_lands_error_response_and_exits_nonzero(spark, tmp_path, monkeypatch):
    error_response = 200, make_status_body(100)
    monkeypatch.setattr(
        cli, "HttpTransport", lambda url: lambda *request: error_response
    )
    assert (
        main(
            [
                "extract",
                "--url",
                "unused",
                "--datasets",
                "7",
                "--landing",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert values(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True), "dataset_id"
    ) == [7]


def test_runs_query_by_name(spark, data_dir, tmp_path):
    output = str(tmp_path / "gate")
    assert main(["query", "min_rows_gate", "--data", data_dir, "--output", output]) == 0
    assert values(spark.read.parquet(output), "passed") == [True]
