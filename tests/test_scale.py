"""Scalability tests covering query plans, data skew and shared storage."""

import random
import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array_repeat, col, lit, month, spark_partition_id

from cubemill import cluster
from cubemill.learning.breaks import structural_breaks
from cubemill.models.baskets import inflation_breadth
from cubemill.models.prices import adjust_seasonally
from cubemill.operators.cells import last_per_key
from cubemill.operators.joins import BROADCAST_LIMIT, fits_broadcast, join_lookup
from cubemill.operators.medians import distributed_median
from cubemill.operators.table_audits import find_stale_periods
from cubemill.plans.loads import upsert_cells
from cubemill.queries import all_queries
from cubemill.queries.plain_sql import get_query_sql
from cubemill.sources.inputs import read_input
from cubemill.warehouse import KeyedTable
from tests.builders import MARCH, delivery, feed, frame, raw, series, values
from tests.compare import assert_matches_sql

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    lookup_plan = plan_of(QUERIES["cell_lookup"](spark, data_dir))
    assert "EqualTo(category_code,0002)" in lookup_plan
    assert "unit:string" not in lookup_plan
    window_plan = plan_of(QUERIES["rolling_window_slice"](spark, data_dir))
    assert "In(category_code" in window_plan
    assert "footnote" not in window_plan


@pytest.mark.parametrize(
    "name",
    [
        "city_inflation_ranking",
        "expectation_suite",
        "gap_fill",
        "jump_outliers",
        "moving_average",
        "national_gap",
        "page_flatten",
        "published_rate_reconciliation",
        "rebase_index",
        "request_outcomes",
        "seasonal_adjustment",
    ],
)
def test_query_uses_one_scan_one_shuffle_and_no_python_udfs(
    spark, data_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, 1)
    assert "Python" not in plan and "SinglePartition" not in plan


def test_structural_break_detection_uses_one_sort(spark, plan_of):
    breaks = structural_breaks(raw(spark, *series([100] * 30 + [110] * 30)))
    assert plan_of(breaks).count(") Sort\n") == 1
    assert values(breaks, "break_kind", "shift") == [("level", 10)]


def test_stale_period_detection_uses_one_sort_and_no_aggregation(spark, plan_of):
    cells = raw(spark, *series([5, 5, ..., None, 5, 6, 5, 5]))
    stale_periods = find_stale_periods(cells, min_figures=1)
    plan = plan_of(stale_periods)
    assert plan.count(") Sort\n") == 1 and "Aggregate" not in plan
    months = (month("first_period"), month("last_period"))
    actual = values(stale_periods, *months, "figures", "index_value")
    assert actual == [(1, 5, 3, 5), (6, 6, 1, 6), (7, 8, 2, 5)]


def test_seasonal_adjustment_uses_one_sort(spark, plan_of):
    short_series = series([90, 110] * 11, dataset_id=2)
    adjusted = adjust_seasonally(raw(spark, *series([90, 110] * 12), *short_series))
    assert plan_of(adjusted).count(") Sort\n") == 1
    assert values(adjusted, "adjusted_value") == pytest.approx([100] * 24)


def test_table_read_uses_partition_pruning(spark, warehouse, plan_of):
    table = warehouse.raw_cells()
    table.append(raw(spark, *series(range(25))))
    pruned_df = table.read(table.partitions()[::2])
    assert "PartitionFilters: [year_id" in plan_of(pruned_df).replace("isnotnull(", "")
    assert values(pruned_df, "value") == [*range(12), 24]


def get_plan_nodes(df):
    """Return a (description, descendant descriptions) pair for each physical plan node."""

    def walk(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        descendants = [pair for child in children for pair in walk(child)]
        line = f"{node.simpleString(200)} => {node.output().mkString(' ')}"
        return [(line, [line for line, _ in descendants]), *descendants]

    return walk(df._jdf.queryExecution().executedPlan().initialPlan())


def test_response_bodies_are_not_shuffled_by_dataset_alone(
    spark, data_dir, no_broadcast
):
    exchanges = [
        line
        for line, _ in get_plan_nodes(QUERIES["catalog_drift"](spark, data_dir))
        if line.startswith("Exchange")
    ]
    assert exchanges and all("run_at" in line.split("=>")[0] for line in exchanges)


def test_semi_join_filters_response_bodies_before_sort_or_shuffle(spark, data_dir):
    subtrees = [
        descendants
        for line, descendants in get_plan_nodes(
            QUERIES["paged_source_scan"](spark, data_dir)
        )
        if line.startswith(("Exchange", "Sort"))
        and any("FileScan" in node for node in descendants)
    ]
    assert subtrees and all(
        any("LeftSemi" in node for node in descendants) for descendants in subtrees
    )


@pytest.fixture
def batch_steps(monkeypatch):
    """Record the Sort, Exchange and WindowGroupLimit nodes of upsert batches in execution order."""
    original_upsert, steps = KeyedTable.upsert, []

    def spy_upsert(table, batch, **options):
        names = (line.split()[0] for line, _ in reversed(get_plan_nodes(batch)))
        steps.extend(
            name for name in names if name in ("Sort", "Exchange", "WindowGroupLimit")
        )
        return original_upsert(table, batch, **options)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    return steps


def test_upsert_deduplicates_deliveries_in_one_sort(spark, warehouse, batch_steps):
    older_row = delivery(3, "3", run_at=MARCH)
    null_key_row = delivery(4, "4", area_code=None)
    deliveries = feed(
        spark,
        delivery(1, "1"),
        delivery(2, "2"),
        delivery(2, "2"),
        older_row,
        null_key_row,
    )
    assert upsert_cells(warehouse, deliveries) == 1
    assert values(warehouse.raw_cells().read(), "value") == [2]
    assert batch_steps == ["Exchange", "Sort", "WindowGroupLimit"]


def test_upsert_deduplicates_hot_key_before_shuffle(spark, warehouse, batch_steps):
    constant_columns = {
        name: lit(value) for name, value in delivery(0, "", unit="%").items()
    }
    sequence_columns = {"feed_id": col("id"), "value_raw": col("id").cast("string")}
    skewed_df = spark.range(300_000, numPartitions=8).withColumns(
        constant_columns | sequence_columns
    )
    assert upsert_cells(warehouse, cluster.truncate_lineage(skewed_df)) == 1
    assert values(warehouse.raw_cells().read(), "value") == [299_999]
    assert batch_steps[:3] == ["Sort", "WindowGroupLimit", "Exchange"]


def test_last_per_key_is_independent_of_partitioning(spark):
    rows = [
        ("z", 1, None),
        ("a", 1, 2),
        ("b", 1, 2),
        (None, 1, 2),
        *[(None, None, None)] * 2,
    ]
    for num_partitions in (1, 5):
        df = frame(spark, "text string, key int, version int", rows).repartition(
            num_partitions
        )
        latest_df = last_per_key(df, ["key"], ["version"])
        assert values(latest_df, *latest_df.columns) == [
            (None, None, None),
            (1, 2, "b"),
        ]


def test_fits_broadcast_measures_data_size(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT, "1000")
    assert fits_broadcast(session.range(10))
    assert not fits_broadcast(session.range(100))
    assert not fits_broadcast(session.range(1).withColumn("text", lit("x" * 1000)))
    assert not fits_broadcast(
        session.range(1).withColumn("list", array_repeat("id", 1000))
    )


def test_hot_key_is_spread_across_partitions_without_broadcast(spark, no_broadcast):
    df = spark.range(30_000, numPartitions=16)
    df = df.withColumn("key", lit(1) + (col("id") < 10).cast("int"))
    lookup = frame(spark, "key int, label string", [(1, "hot"), (3, "unused")])
    joined = join_lookup(df, lookup, ["key"], "left")
    with cluster.default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 10_000


def test_distributed_median_is_exact(spark):
    rng = random.Random(5)
    groups = {
        "hot": [rng.random() for _ in range(3000)],
        "ties": [float(rng.randrange(4)) for _ in range(1001)],
        "halves": [1.0] * 500 + [2.0] * 500,
        "one": [-3.0],
    }
    df = frame(
        spark, "name string, x double", [(g, x) for g in groups for x in groups[g]]
    )
    with cluster.default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        medians = dict(distributed_median(df, ["name"], "x").collect())
    assert medians == {name: statistics.median(group) for name, group in groups.items()}


def test_inflation_breadth_matches_sql_when_baskets_exceed_task_limit(spark, data_dir):
    breadth = inflation_breadth(
        read_input(spark, data_dir, "raw_cells"), in_task_categories=1
    )
    assert_matches_sql(breadth, get_query_sql("inflation_breadth"), data_dir)


def test_temp_paths_use_shared_root_and_cluster_requires_checkpoint_dir():
    def make_fake_session(master, settings):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=settings, sparkContext=context)

    configured_session = make_fake_session(
        "yarn", {cluster.CHECKPOINT_DIR: "hdfs:///shared/"}
    )
    assert cluster.new_shared_path(configured_session, "job").startswith(
        "hdfs:///shared/cubemill/job-"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=cluster.CHECKPOINT_DIR):
            cluster.get_shared_root(make_fake_session(master, {}))
