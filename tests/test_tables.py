import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, input_file_name, lit, raise_error, when

from cubemill.models.views import STAGED_CELLS, stage_cells
from cubemill.operators.checks import CheckFailed
from cubemill.warehouse import KeyedTable, Warehouse
from cubemill.warehouse.folders import Folder
from tests.builders import APRIL, JUNE, MARCH, MAY, raw, series, make_raw_cell, values


@pytest.fixture(params=["few datasets", "many datasets"])
def table(request, warehouse):
    if request.param == "many datasets":
        request.getfixturevalue("no_broadcast")
    return warehouse.raw_cells()


def get_data_files(table):
    return set(values(table.read(), input_file_name()))


def test_upsert_inserts_updates_and_preserves_unmatched_rows(spark, table):
    housing_row = make_raw_cell(200, category_code="0045")
    old_row = make_raw_cell(7, time_code="2019000101")
    table.upsert(raw(spark, make_raw_cell(100, unit="%"), housing_row, old_row))
    versions = table.versions()

    batch_df = raw(
        spark,
        make_raw_cell(None, loaded_at=MARCH),
        make_raw_cell(300, category_code="0054", unit=""),
    )
    for _ in range(2):
        profile = table.upsert(batch_df)
        assert values(table.read(), "category_code", "value", "unit", "loaded_at") == [
            ("0002", None, None, MARCH),
            ("0002", 7, None, APRIL),
            ("0045", 200, None, APRIL),
            ("0054", 300, "", APRIL),
        ]
    assert (profile.rows, profile.nulls["value"]) == (2, 1)
    assert [year for year, _ in profile.partitions] == [2026]
    assert [year for (year, _), _ in table.versions().items() & versions.items()] == [
        2019
    ]


def test_versioned_upsert_keeps_newer_rows_and_overwrites_on_ties(spark, table):
    table.append(
        raw(spark, *(make_raw_cell(1, area_code=area, loaded_at=MAY) for area in "abc"))
    )
    timestamps = dict(zip("abcd", [APRIL, MAY, JUNE, MARCH]))
    batch_rows = [
        make_raw_cell(2, area_code=area, loaded_at=ts)
        for area, ts in timestamps.items()
    ]
    table.upsert(raw(spark, *batch_rows), newest_by=["loaded_at", "feed_id"])
    assert values(table.read(), "area_code", "value") == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
        ("d", 2),
    ]


def test_invalid_and_empty_batches_write_nothing(spark, warehouse):
    table = warehouse.raw_cells()
    table.append(raw(spark, make_raw_cell(1)))
    versions = table.versions()
    invalid_rows_by_message = {
        "1 rows with a null area_code": make_raw_cell(3, area_code=None),
        "1 rows with a null loaded_at": make_raw_cell(3, dataset_id=2, loaded_at=None),
        "1 rows with a repeated key": make_raw_cell(3),
    }
    for message, invalid_row in invalid_rows_by_message.items():
        for write_fn in (table.upsert, table.insert_new):
            with pytest.raises(CheckFailed, match=message):
                write_fn(raw(spark, make_raw_cell(2), invalid_row))
    assert table.upsert(raw(spark)).rows == 0
    assert table.versions() == versions


def test_task_failure_during_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.raw_cells()
    table.append(raw(spark, *series([1, 2, 3])))
    failing_expr = when(col("value") == 3, raise_error(lit("lost"))).otherwise(lit(9))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            table.partitions(), table.read().withColumn("value", failing_expr)
        )
    assert values(table.read(), "value") == [1, 2, 3]


def test_delete_empties_partitions_and_keeps_rows_where_predicate_is_null(
    spark, warehouse
):
    table = warehouse.raw_cells()
    only_row_in_partition = make_raw_cell(900, time_code="2025000202")
    retained_rows = [
        make_raw_cell(None, area_code="a"),
        make_raw_cell(1, area_code="b"),
    ]
    table.append(raw(spark, make_raw_cell(800), only_row_in_partition, *retained_rows))
    assert table.delete(col("value") > 500) == 2
    assert table.delete(col("value") > 500) == 0

    reopened = Warehouse(
        spark, warehouse.root, f"{warehouse.prefix}again_"
    ).create_layers()
    for table_handle in (table, reopened.raw_cells()):
        assert values(table_handle.read(), "area_code") == ["a", "b"]


def test_bucketing_limits_upsert_to_affected_buckets(spark, warehouse):
    def open_warehouse(prefix, num_buckets):
        return Warehouse(
            spark, warehouse.root, warehouse.prefix + prefix, num_buckets
        ).create_layers()

    table = open_warehouse("split_", num_buckets=4).raw_cells()
    table.append(
        raw(
            spark,
            *(make_raw_cell(dataset, dataset_id=dataset) for dataset in range(20)),
        )
    )
    files = get_data_files(table)
    versions = table.versions()
    table.upsert(raw(spark, make_raw_cell(99, dataset_id=19)))
    assert values(table.read(), "value") == [*range(19), 99]
    assert table.versions() != versions
    assert len(files & get_data_files(table)) == 3

    assert table.delete(col("value") < 99) == 19
    assert values(
        open_warehouse("again_", num_buckets=4).raw_cells().read(), "value"
    ) == [99]
    for wrong_bucket_count in (1, 8):
        with pytest.raises(ValueError, match="is not partitioned by"):
            open_warehouse("wrong_", wrong_bucket_count).raw_cells()


@pytest.fixture
def many_datasets(spark, warehouse):
    """Return the default raw table with a 2019-2025 monthly series for each of 40 datasets."""
    rows = [
        row
        for dataset in range(40)
        for row in series(range(84), 2019, dataset_id=dataset)
    ]
    table = warehouse.raw_cells()
    table.append(raw(spark, *rows))
    return table


def get_rewritten_partitions(write_fn, table):
    versions_before = table.versions()
    write_fn()
    return sorted(
        partition for partition, _ in table.versions().items() - versions_before.items()
    )


def test_single_dataset_change_rewrites_only_affected_years_in_its_bucket(
    spark, many_datasets
):
    table = many_datasets
    batch_df = raw(spark, *series([7] * 60, 2021, category_code="new"))
    rewritten = get_rewritten_partitions(lambda: table.upsert(batch_df), table)
    bucket = rewritten[0][1]
    assert rewritten == [(year, bucket) for year in range(2021, 2026)]
    assert table.read(rewritten).count() < table.read().count() / 6

    single_cell_filter = expr("category_code = 'new' AND time_code = '2022000303'")
    assert get_rewritten_partitions(
        lambda: table.delete(single_cell_filter), table
    ) == [(2022, bucket)]


def test_upsert_rewrites_only_year_bucket_pairs_in_batch(spark, many_datasets):
    batch_df = raw(spark, *(series([9], 2019 + n, dataset_id=n)[0] for n in range(7)))
    rewritten = get_rewritten_partitions(
        lambda: many_datasets.upsert(batch_df), many_datasets
    )
    assert len(rewritten) == 7 and len({bucket for _, bucket in rewritten}) > 1


def test_upsert_shuffles_only_datasets_in_batch(spark, many_datasets, monkeypatch):
    original_merge = KeyedTable._merge
    shuffled_dataset_ids = set()

    def spy_merge(table, existing_df, *args):
        shuffled_dataset_ids.update(values(existing_df, "dataset_id"))
        return original_merge(table, existing_df, *args)

    monkeypatch.setattr(KeyedTable, "_merge", spy_merge)
    many_datasets.upsert(
        raw(spark, *(series([-1], dataset_id=n)[0] for n in range(20)))
    )
    assert shuffled_dataset_ids == set(range(20))
    assert many_datasets.read().selectExpr(
        "count(*)", "count_if(value < 0)"
    ).first() == (3360, 20)


def test_upsert_sorts_once_and_append_does_not_sort(spark, table, monkeypatch):
    original_insert_into = DataFrameWriter.insertInto
    sort_counts = []

    def spy_insert_into(writer, name, **options):
        plan_df = spark.sql(
            f"EXPLAIN INSERT INTO {name} SELECT * FROM {{rows}}", rows=writer._df
        )
        sort_counts.append(plan_df.first().plan.count("Sort [year_id"))
        original_insert_into(writer, name, **options)

    monkeypatch.setattr(DataFrameWriter, "insertInto", spy_insert_into)
    table.append(raw(spark, *series([1] * 600)))
    table.upsert(raw(spark, *series([2] * 500)))
    assert sort_counts == [0, 1]
    assert values(table.read(), "value") == [1] * 100 + [2] * 500


def test_parquet_files_avoid_int96_and_have_statistics_only_for_key_columns(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.parquet.outputTimestampType")
    table = Warehouse.scratch(session).raw_cells()
    table.append(raw(session, *series([1, None], unit="%")))
    table.upsert(raw(session, *series([..., ..., 3], unit="%")))
    for path in table.read().inputFiles():
        columns = pq.read_metadata(path).row_group(0).to_dict()["columns"]
        assert all(column["physical_type"] != "INT96" for column in columns)
        columns_with_stats = [
            column["path_in_schema"] for column in columns if column["is_stats_set"]
        ]
        assert columns_with_stats == list(table.layout.key)
    for condition, expected in [("value > 2", [3]), ("value IS NULL", [None])]:
        assert values(table.read().filter(condition), "value") == expected
    assert values(table.read(), "loaded_at") == [APRIL] * 3


def test_batch_is_staged_to_files_and_cleaned_up_even_if_rejected(
    spark, table, monkeypatch
):
    original_profile = KeyedTable._profile
    staged_files = []

    def spy_profile(table, batch_df, *args):
        assert not batch_df.is_cached
        staged_files.append(batch_df.inputFiles())
        return original_profile(table, batch_df, *args)

    monkeypatch.setattr(KeyedTable, "_profile", spy_profile)
    table.upsert(raw(spark, make_raw_cell(1)))
    with pytest.raises(CheckFailed, match="a repeated key"):
        table.upsert(raw(spark, make_raw_cell(2), make_raw_cell(3)))
    assert values(table.read(), "value") == [1]
    assert len(staged_files) == 2 and all(staged_files)
    assert all(
        Folder(spark, path).usage() == (0, 0)
        for paths in staged_files
        for path in paths
    )


def test_repeated_upserts_do_not_accumulate_small_files(spark, warehouse):
    table = Warehouse(
        spark, warehouse.root, warehouse.prefix, dataset_buckets=1
    ).raw_cells()
    table.append(
        raw(spark, *(make_raw_cell(0, dataset_id=dataset) for dataset in range(12)))
    )
    for dataset in range(10):
        table.upsert(raw(spark, make_raw_cell(1, dataset_id=dataset)))
        assert len(table.read().inputFiles()) <= 3
    assert values(table.read(), "value") == [0] * 2 + [1] * 10


def test_opening_table_does_not_list_data_files(
    spark, warehouse, many_datasets, monkeypatch
):
    list_names, listed_names = Folder.names, []
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listed_names.extend(list_names(*args)) or list_names(*args),
    )
    catalog_metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    discovered_before = catalog_metrics.METRIC_FILES_DISCOVERED().getCount()
    reopened = Warehouse(
        spark, warehouse.root, f"{warehouse.prefix}again_"
    ).create_layers()
    assert reopened.raw_cells().partitions() == many_datasets.partitions()
    assert catalog_metrics.METRIC_FILES_DISCOVERED().getCount() == discovered_before
    assert listed_names and all("=" in name for name in listed_names)


def test_catalog_has_descriptions_for_tables_views_and_columns(spark, warehouse):
    table = warehouse.raw_cells()
    stage_cells(warehouse)
    for name in (table.name, warehouse.name(STAGED_CELLS)):
        assert spark.catalog.getTable(name).description
        assert all(
            column.description or column.isPartition
            for column in spark.catalog.listColumns(name)
        )


def test_edge_case_codes_round_trip_unchanged(spark, warehouse):
    codes = [
        "",
        " ",
        "0002",
        "2",
        "a/b=c",
        "A",
        "a",
        "a ",
        "２０２６000202",
        "0001000101",
    ]
    df = raw(
        spark,
        *(
            make_raw_cell("0.00000001", area_code=code, time_code=code)
            for code in codes
        ),
    )
    table = warehouse.raw_cells()
    table.upsert(df)
    assert values(table.read(), *df.columns) == values(df, *df.columns)


def test_publish_table_overwrites_existing_table(spark, warehouse):
    warehouse.publish_table(
        "marts.figures", raw(spark, make_raw_cell(1), make_raw_cell(2, dataset_id=2))
    )
    warehouse.publish_table(
        "marts.figures", raw(spark, make_raw_cell(3)).select("value")
    )
    assert [tuple(row) for row in warehouse.read("marts.figures").collect()] == [(3,)]


def test_failed_rebuild_leaves_published_table_unchanged(spark, warehouse):
    warehouse.publish_table("marts.figures", spark.range(3))
    failing_expr = when(col("id") == 7, raise_error(lit("lost"))).otherwise(col("id"))
    with pytest.raises(Exception, match="lost"):
        warehouse.publish_table(
            "marts.figures", spark.range(8).withColumn("id", failing_expr)
        )
    assert values(warehouse.read("marts.figures"), "id") == [0, 1, 2]

    self_referencing_df = warehouse.read("marts.figures").filter("id > 0")
    assert values(
        warehouse.publish_table("marts.figures", self_referencing_df), "id"
    ) == [1, 2]


def test_upsert_conforms_batch_to_schema_once(spark, warehouse, monkeypatch):
    table = warehouse.raw_cells()
    original_conform = KeyedTable._conform
    calls = []
    table.append(raw(spark, make_raw_cell(1), make_raw_cell(2, dataset_id=2)))
    monkeypatch.setattr(
        KeyedTable,
        "_conform",
        lambda *args: calls.append(args) or original_conform(*args),
    )
    table.upsert(raw(spark, make_raw_cell(3)))
    assert (values(table.read(), "value"), len(calls)) == ([2, 3], 1)


def test_new_partitions_are_reconciled_without_checksums(spark, warehouse, monkeypatch):
    table = Warehouse(
        spark, warehouse.root, warehouse.prefix, dataset_buckets=1
    ).raw_cells()
    source_df = raw(spark, *series(range(36)))
    target_partitions = {(2019, 0), (2020, 0), (2021, 0)}
    with monkeypatch.context() as patch:
        patch.delattr(KeyedTable, "_checksums")
        assert table.reconcile(target_partitions, source_df) == [(2020, 0), (2021, 0)]
    assert values(table.read(), "value") == list(range(24))
    assert table.reconcile(target_partitions, source_df) == []
