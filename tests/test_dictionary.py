from cubemill.models.views import STAGED_CELLS, stage_cells
from cubemill.queries.loads import data_dictionary
from cubemill.queries.plain_sql import get_query_sql
from cubemill.warehouse import Warehouse
from cubemill.warehouse.dictionary import describe_table
from cubemill.warehouse.layers import CELLS
from tests.builders import raw, make_raw_cell, values

DOCUMENTED_FIELDS = (
    "column_name",
    "data_type",
    "table_description",
    "column_description",
)


def test_descriptions_persist_after_load_and_repeated_setup(spark, warehouse):
    table = warehouse.raw_cells()
    stage_cells(warehouse)
    before = {
        name: values(describe_table(warehouse, name), *DOCUMENTED_FIELDS)
        for name in (CELLS, STAGED_CELLS)
    }
    assert (
        values(describe_table(warehouse, STAGED_CELLS), "row_count", "null_rows")
        == [(0, 0)] * 10
    )

    table.upsert(raw(spark, make_raw_cell(1)))
    table.upsert(
        raw(
            spark,
            make_raw_cell(2, unit=""),
            make_raw_cell(0, tab_code="TEST", unit=None),
        )
    )
    reopened = Warehouse(spark, warehouse.root, warehouse.prefix).create_layers()
    reopened.raw_cells()
    stage_cells(reopened)
    for name, expected in before.items():
        entries = describe_table(reopened, name)
        assert values(entries, *DOCUMENTED_FIELDS) == expected
        assert values(
            entries.filter("column_name = 'unit'"), "row_count", "null_rows"
        ) == [(2, 1)]


def test_descriptions_are_read_from_the_catalog(spark, warehouse):
    spark.sql(
        f"ALTER TABLE {warehouse.raw_cells().name} ALTER COLUMN unit COMMENT 'Reworded'"
    )
    unit_entry = describe_table(warehouse, CELLS).filter("column_name = 'unit'")
    assert values(unit_entry, "column_description") == ["Reworded"]
