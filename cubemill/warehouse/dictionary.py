"""Data dictionary with catalog metadata, row counts and null counts for a table or view."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, inline, lit, struct
from pyspark.sql.catalog import Column as CatalogColumn

from cubemill.warehouse.layers import Warehouse


def describe_table(
    warehouse: Warehouse, name: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Return one row per column of a table or view, omitting partition and ``exclude`` columns.

    Types and descriptions come from the catalog; missing descriptions are null. ``row_count`` and
    each column's ``null_rows`` are computed in a single scan and are 0 for an empty table.
    """
    catalog = warehouse.spark.catalog
    df = warehouse.read(name)
    table = catalog.getTable(warehouse.name(name))

    def build_entry(column: CatalogColumn) -> Column:
        metadata = {
            "layer": name.partition(".")[0],
            "column_name": column.name,
            "data_type": column.dataType,
            "table_description": table.description or None,
            "column_description": column.description,
        }
        return struct(
            *(
                lit(value).cast("string").alias(field)
                for field, value in metadata.items()
            ),
            count("*").alias("row_count"),
            count_if(df[column.name].isNull()).alias("null_rows"),
        )

    columns = catalog.listColumns(warehouse.name(name))
    entries = [
        build_entry(c) for c in columns if not c.isPartition and c.name not in exclude
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))
