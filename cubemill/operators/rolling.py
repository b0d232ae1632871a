"""The rolling window of the latest months in each dataset's code lists.

The window is derived from the catalog, never from the current date. A member counts as a month if
its name contains the month suffix, which also matches quarters. Members are not deduplicated, so
one that is listed twice takes two positions in the window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    lit,
    row_number,
    size,
    sort_array,
    when,
)

from cubemill.cluster import truncate_lineage
from cubemill.functions.literals import isin_literals
from cubemill.functions.timecodes import is_monthly, period
from cubemill.operators.cells import parse_cell_value, has_codes, get_latest_cells
from cubemill.operators.joins import sort_merge_join, join_lookup
from cubemill.protocol import MONTH_SUFFIX
from cubemill.schemas import CELL_KEY, DIMENSIONS
from cubemill.scope import PRICE_INDEX, WINDOW_MONTHS, Scope


def get_monthly_members(catalog: DataFrame) -> DataFrame:
    """Return the time members whose name contains the month suffix."""
    is_time = col("dimension_id") == DIMENSIONS["time_code"]
    return catalog.filter(is_time & col("member_name").contains(MONTH_SUFFIX))


def get_latest_months(catalog: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Return one row per dataset and window position, ranked by time code descending.

    Spark also applies the rank limit within each task, so only candidate rows are shuffled.
    """
    rank = row_number().over(Window.partitionBy("dataset_id").orderBy(desc("code")))
    ranked = get_monthly_members(catalog).select(
        "dataset_id", rank.alias("month_rank"), col("code").alias("time_code")
    )
    return ranked.filter(col("month_rank") <= months)


def build_dataset_windows(catalog: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Return the ``window`` array of time codes, newest first, for each dataset that has one."""
    window_codes = sort_array(collect_list("time_code"), asc=False)
    return (
        get_latest_months(catalog, months)
        .groupBy("dataset_id")
        .agg(window_codes.alias("window"))
    )


def summarize_windows(catalog: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Report each dataset's window size, bounds, ``is_short`` flag and distinct valid months."""
    datasets = catalog.select("dataset_id").distinct()
    dataset_months = sort_merge_join(
        datasets, get_latest_months(catalog, months), ["dataset_id"], "left"
    )
    return dataset_months.groupBy("dataset_id").agg(
        count("time_code").cast("int").alias("month_count"),
        F.max("time_code").alias("newest_code"),
        F.min("time_code").alias("oldest_code"),
        (count("time_code") < months).alias("is_short"),
        size(collect_set(when(is_monthly(), col("time_code")))).alias("true_months"),
    )


def build_request_code_lists(
    catalog: DataFrame, scope: Scope = PRICE_INDEX, months: int = WINDOW_MONTHS
) -> DataFrame:
    """Build the comma-separated lists of in-scope catalog codes to request for each dataset.

    A list is empty if the dataset has no code in scope, and null if the scope does not filter
    that dimension.
    """

    def build_code_list(column: str) -> Column:
        dimension = DIMENSIONS[column]
        scope_codes = scope.code_lists().get(column)
        in_scope = (col("dimension_id") == dimension) & isin_literals(
            "code", scope_codes or []
        )
        codes = sort_array(collect_set(when(in_scope, col("code"))))
        return when(lit(scope_codes is not None), concat_ws(",", codes)).alias(
            f"cd_{dimension}"
        )

    code_lists = catalog.groupBy("dataset_id").agg(
        build_code_list("tab_code"),
        build_code_list("category_code"),
        build_code_list("area_code"),
    )
    request_params = sort_merge_join(
        code_lists, build_dataset_windows(catalog, months), ["dataset_id"], "left"
    )
    return request_params.withColumn("cd_time", concat_ws(",", "window")).drop("window")


def get_latest_cells_in_window(
    feed: DataFrame,
    catalog: DataFrame,
    scope: Scope = PRICE_INDEX,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Return the latest value of every cell that is in ``scope`` and in its dataset's window."""
    windows = truncate_lineage(build_dataset_windows(catalog, months))
    joined = join_lookup(
        feed.filter(scope.keeps() & has_codes()), windows, ["dataset_id"]
    )
    return get_latest_cells(
        joined.filter(array_contains("window", col("time_code")))
    ).select(
        *CELL_KEY,
        period().alias("period"),
        parse_cell_value().alias("index_value"),
        "value_raw",
        "unit",
        "run_at",
    )
