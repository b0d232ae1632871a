"""Tests that task size stays bounded, so the task count scales with table size."""

import uuid

import pyarrow.parquet as pq
import pytest

from cubemill.cluster import TASK_BYTES, configure_task_size
from cubemill.queries import all_queries
from cubemill.schemas import INPUT_SCHEMAS
from cubemill.streaming.runner import process_available_batches, read_landing_stream
from cubemill.warehouse import Warehouse
from cubemill.warehouse.folders import Folder
from tests.builders import cell, delivery, frame, run, series

SCAN_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

SORTING_QUERIES = [
    "rolling_window_slice",
    "structural_breaks",
    "frozen_series",
    "composite_index",
    "city_inflation_ranking",
    "seasonal_adjustment",
    "unique_grain",
    "category_contributions",
    "load_stamp",
    "load_row_counts",
    "refresh_verdict",
    "quarantine_load",
    "revision_risk_model",
]


def test_shuffle_partition_count_grows_with_table_size(spark):
    session, settings = spark.newSession(), []
    for gibibytes in (1, 6, 2):
        configure_task_size(session, gibibytes << 30)
        settings.append(
            [
                int(session.conf.get(key))
                for key in (SCAN_BYTES_KEY, SHUFFLE_BYTES_KEY, INITIAL_PARTITIONS_KEY)
            ]
        )
    assert settings == [
        [8 << 20, 16 << 20, partitions] for partitions in (512, 3072, 3072)
    ]


def test_task_sizing_preserves_smaller_settings_and_can_be_disabled(spark):
    session = spark.newSession()
    session.conf.set(SCAN_BYTES_KEY, "2MB")
    session.conf.set(SHUFFLE_BYTES_KEY, "1g")
    for limit, shuffle_bytes in [("0", "1g"), ("4m", str(8 << 20))]:
        session.conf.set(TASK_BYTES, limit)
        configure_task_size(session, 1000)
        settings = [
            session.conf.get(key, None)
            for key in (SCAN_BYTES_KEY, SHUFFLE_BYTES_KEY, INITIAL_PARTITIONS_KEY)
        ]
        assert settings == ["2MB", shuffle_bytes, None]


def test_local_stream_limits_only_state_partitions_to_core_count(spark, tmp_path):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    task_counts = []
    session.conf.unset("spark.sql.shuffle.partitions")
    session.conf.set(SHUFFLE_BYTES_KEY, "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    warehouse = Warehouse.scratch(session)
    landing_path = str(tmp_path / "landing")
    session.range(100_000, numPartitions=1).write.parquet(landing_path)
    stream_df = read_landing_stream(session, landing_path, "id bigint")

    def count_tasks(batch_df):
        task_counts.append(batch_df.distinct().rdd.getNumPartitions())

    process_available_batches(stream_df, warehouse, "stateless", count_tasks)
    assert task_counts == [200]
    process_available_batches(
        stream_df.groupBy("id").count(),
        warehouse,
        "stateful",
        lambda batch_df: batch_df.count(),
    )
    state_partitions = Folder(session, warehouse.root).names(
        "progress/stateful/state/0"
    )
    assert len(state_partitions) == num_cores


@pytest.fixture(scope="module")
def small_cube(spark, tmp_path_factory):
    """Write each synthetic input table as a single Parquet file with small row groups."""
    input_dir = tmp_path_factory.mktemp("cube")
    cells = [
        row
        for n in range(4)
        for row in series(range(1, 25), dataset_id=n, area_code="13A01")
    ]
    rows_by_table = {
        "raw_cells": cells,
        "cell_feed": [delivery(n, "7", **row) for n, row in enumerate(cells)],
        "api_responses": run([cell("7")]),
        "catalog_members": [(1, "time", "2020000101", "2020年1月", None)],
        "basket_weights": [(1, "13A01", "0002", 5)],
        "survey_areas": [("13A01", "A city", "3")],
    }
    for name, rows in rows_by_table.items():
        table = frame(spark, INPUT_SCHEMAS[name], rows).toArrow()
        pq.write_table(table, input_dir / f"{name}.parquet", row_group_size=4)
    return input_dir


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_query_splits_input_by_task_size(spark, small_cube, name):
    session = spark.newSession()
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    session.conf.set(
        TASK_BYTES, (small_cube / "raw_cells.parquet").stat().st_size // 24
    )
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        all_queries()[name](session, str(small_cube)).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= 24
