"""Staging and intermediate models, defined as SQL views so they always reflect the latest load."""

from pyspark.sql import DataFrame

from cubemill.functions.literals import isin_sql
from cubemill.functions.numbers import finite_or_null_sql
from cubemill.functions.timecodes import is_monthly_sql, period_sql, staged_period_sql
from cubemill.models.labour import (
    TOTAL_CATEGORY,
    EMPLOYMENT_MEASURE,
    UNEMPLOYMENT_MEASURE,
)
from cubemill.scope import INDEX_MEASURE, MAJOR_GROUPS
from cubemill.warehouse import Warehouse
from cubemill.warehouse.layers import CELLS

LABOUR = "raw.labour"
STAGED_CELLS = "staging.cells"
STAGED_LABOUR = "staging.labour"
LABOUR_INDICATORS = "intermediate.labour_indicators"

_IS_MAJOR_GROUP = isin_sql("category_code", MAJOR_GROUPS)


def staged_cells_sql(warehouse: Warehouse) -> str:
    """Return SQL selecting all raw rows with a ``period`` date and ``value`` as ``index_value``."""
    return f"""
        SELECT dataset_id, tab_code, area_code, category_code, time_code,
               {staged_period_sql()} AS period, value AS index_value, value_raw, unit, loaded_at
        FROM {warehouse.name(CELLS)}
    """


def stage_cells(warehouse: Warehouse) -> DataFrame:
    """Publish the staging view of the raw table."""
    description = "Every raw cell, test rows included, with its month as a date"
    return warehouse.publish_view(
        STAGED_CELLS, staged_cells_sql(warehouse), description
    )


def stage_labour(warehouse: Warehouse) -> DataFrame:
    """Publish the labour staging view, adding a ``period`` date and nulling non-finite values."""
    query = f"""
        SELECT tab_code, area_code, category_code, time_code, {period_sql()} AS period,
               {finite_or_null_sql("value")} AS labour_value, value_raw, unit
        FROM {warehouse.name(LABOUR)}
    """
    return warehouse.publish_view(
        STAGED_LABOUR, query, "Labour figures with their month as a date"
    )


def category_pivot(warehouse: Warehouse) -> DataFrame:
    """Publish a view that pivots major groups into columns, by dataset, area and month."""
    pivot_columns = ", ".join(
        f"max(index_value) FILTER (WHERE category_code = '{code}') AS {name}"
        for code, name in MAJOR_GROUPS.items()
    )
    query = f"""
        SELECT dataset_id, area_code, period, {pivot_columns}
        FROM ({_monthly_index_sql(warehouse)})
        WHERE {_IS_MAJOR_GROUP}
        GROUP BY dataset_id, area_code, period
    """
    return warehouse.publish_view("intermediate.category_pivot", query)


def labour_indicators(warehouse: Warehouse) -> DataFrame:
    """Publish headline labour indicators with one row per area and month to avoid join fan-out."""
    query = f"""
        SELECT area_code, period,
               max(labour_value) FILTER (WHERE tab_code = '{EMPLOYMENT_MEASURE}')::double
                   AS people_in_work,
               max(labour_value) FILTER (WHERE tab_code = '{UNEMPLOYMENT_MEASURE}')::double
                   AS unemployment_pct
        FROM {warehouse.name(STAGED_LABOUR)}
        WHERE category_code = '{TOTAL_CATEGORY}' AND period IS NOT NULL
        GROUP BY area_code, period
    """
    return warehouse.publish_view(LABOUR_INDICATORS, query)


def prices_with_labour(warehouse: Warehouse) -> DataFrame:
    """Publish monthly prices left-joined to labour indicators on area and month."""
    query = f"""
        SELECT dataset_id, area_code, category_code, period, index_value,
               people_in_work, unemployment_pct
        FROM ({_monthly_index_sql(warehouse)})
        LEFT JOIN {warehouse.name(LABOUR_INDICATORS)} USING (area_code, period)
    """
    return warehouse.publish_view("intermediate.prices_with_labour", query)


def area_months(warehouse: Warehouse) -> DataFrame:
    """Publish each area's monthly mean index across major groups, with its unemployment rate."""
    query = f"""
        WITH prices AS (
            SELECT dataset_id, area_code, period, sum(index_value)::double / count(*) AS mean_index
            FROM ({_monthly_index_sql(warehouse)})
            WHERE {_IS_MAJOR_GROUP} AND index_value IS NOT NULL
            GROUP BY dataset_id, area_code, period
        )
        SELECT dataset_id, area_code, period, mean_index, unemployment_pct
        FROM prices LEFT JOIN {warehouse.name(LABOUR_INDICATORS)} USING (area_code, period)
    """
    return warehouse.publish_view("intermediate.area_months", query)


def _monthly_index_sql(warehouse: Warehouse) -> str:
    return f"""
        SELECT * FROM {warehouse.name(STAGED_CELLS)}
        WHERE tab_code = '{INDEX_MEASURE}' AND {is_monthly_sql()}
    """
