"""Streaming tests for late, duplicate and partial deliveries, restarting the query after each."""

import pytest
from pyspark.errors import StreamingQueryException

from cubemill.plans.loads import quarantine
from cubemill.streaming import loads
from cubemill.streaming.runner import read_landing_stream
from cubemill.warehouse import KeyedTable
from tests.builders import (
    APRIL,
    FEBRUARY_CODE,
    JUNE,
    MARCH,
    MAY,
    cell,
    delivery,
    feed,
    raw,
    responses,
    run,
    make_raw_cell,
    values,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Append rows to the landing directory, then restart the job to process them."""

    def write_and_run(job, df):
        df.coalesce(1).write.mode("append").parquet(str(tmp_path))
        return job(
            warehouse, read_landing_stream(spark, str(tmp_path), df.schema.toDDL())
        )

    return write_and_run


@pytest.fixture
def crash_after(monkeypatch):
    """Patch a table method to raise once after it completes, forcing a micro-batch replay."""

    def inject_failure(method_name):
        original = getattr(KeyedTable, method_name)

        def call_then_raise(*args, **kwargs):
            monkeypatch.undo()
            original(*args, **kwargs)
            raise InterruptedError

        monkeypatch.setattr(KeyedTable, method_name, call_then_raise)
        return pytest.raises(StreamingQueryException)

    return inject_failure


def test_older_cell_does_not_overwrite_newer_cell(
    spark, warehouse, deliver, crash_after
):
    warehouse.raw_cells().append(
        raw(spark, make_raw_cell(0, area_code="a"), make_raw_cell(0, area_code="b"))
    )
    null_key_row = delivery(9, "9", area_code=None)
    with crash_after("upsert"):
        deliver(
            loads.upsert_cells, feed(spark, delivery(5, "newest", JUNE), null_key_row)
        )
    late_rows = [
        delivery(4, "same run, sent earlier", JUNE),
        delivery(6, "older run", MAY),
        delivery(7, "older than stored", MARCH, area_code="a"),
        delivery(8, "as old as stored", APRIL, area_code="b"),
    ]
    table = deliver(loads.upsert_cells, feed(spark, *late_rows, null_key_row))
    assert values(table, "value_raw") == ["0", "as old as stored", "newest"]
    assert values(quarantine(warehouse).read(), "feed_id", "reason") == [
        (9, "null_code")
    ]


def test_release_is_not_applied_until_complete(spark, deliver, crash_after):
    metadata, first_page, second_page = run([cell("1")], [cell("2")], run_at=JUNE)
    retry_attempt = {**second_page, "attempt": 2}
    assert (
        deliver(
            loads.apply_releases, responses(spark, retry_attempt, metadata, first_page)
        ).count()
        == 0
    )

    failed_attempt = {**second_page, "http_status": 503, "body": ""}
    with crash_after("upsert"):
        deliver(loads.apply_releases, responses(spark, failed_attempt))
    late_run = run([cell("old"), cell("3", time=FEBRUARY_CODE)], run_at=MAY)
    table = deliver(loads.apply_releases, responses(spark, *late_run))
    assert values(table, "value", "loaded_at") == [(2, JUNE), (3, MAY)]


def test_annual_mart_retracts_superseded_values(spark, deliver):
    metric_columns = ["months_observed", "mean_index", "min_index", "max_index"]
    first_batch = [delivery(1, "10"), delivery(2, "30", time_code=FEBRUARY_CODE)]
    mart = deliver(loads.maintain_annual_mart, feed(spark, *first_batch))
    assert values(mart, *metric_columns) == [(2, 20, 10, 30)]

    second_batch = [
        delivery(3, "***", JUNE),
        delivery(4, "20", JUNE, time_code=FEBRUARY_CODE),
        delivery(5, "99", MARCH),
    ]
    mart = deliver(loads.maintain_annual_mart, feed(spark, *second_batch, *first_batch))
    assert values(mart, *metric_columns) == [(1, 20, 20, 20)]
