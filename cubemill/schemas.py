"""Key columns and explicit schemas for the input tables.

Every read specifies a schema, because inference would parse a code such as ``0002`` as a number.
"""

CODES = ("tab_code", "area_code", "category_code", "time_code")
CELL_KEY = ("dataset_id", *CODES)
SERIES_KEY = ("dataset_id", "area_code", "category_code")
RUN_KEY = ("dataset_id", "run_at")
RUN_CELL_KEY = (*RUN_KEY, *CODES)
REQUEST_KEY = (*RUN_KEY, "endpoint", "start_position")
RESPONSE_KEY = (*REQUEST_KEY, "attempt")

# Maps each code column to the dimension that defines its code list.
DIMENSIONS = {
    "tab_code": "tab",
    "area_code": "area",
    "category_code": "cat01",
    "time_code": "time",
}

VALUE_TYPE = "decimal(28,8)"
DIFFERENCE_TYPE = "decimal(38,8)"

CODE_COLUMNS_DDL = ", ".join(f"{column} string" for column in CODES)
SERIES_COLUMNS_DDL = "dataset_id bigint, area_code string, category_code string"

RAW_CELLS_SCHEMA = (
    f"dataset_id bigint, {CODE_COLUMNS_DDL}, value {VALUE_TYPE}, value_raw string, unit string, "
    "loaded_at timestamp"
)
CELL_FEED_SCHEMA = (
    f"feed_id bigint, dataset_id bigint, run_at timestamp, {CODE_COLUMNS_DDL}, value_raw string, "
    "unit string, footnote string, received_at timestamp"
)
API_RESPONSES_SCHEMA = (
    "dataset_id bigint, run_at timestamp, endpoint string, start_position bigint, attempt int, "
    "http_status int, elapsed_ms int, body string, received_at timestamp"
)
CATALOG_MEMBERS_SCHEMA = "dataset_id bigint, dimension_id string, code string, member_name string, parent_code string"
BASKET_WEIGHTS_SCHEMA = (
    "dataset_id bigint, area_code string, category_code string, weight bigint"
)
LABOUR_CELLS_SCHEMA = f"{CODE_COLUMNS_DDL}, value double, value_raw string, unit string"
SURVEY_AREAS_SCHEMA = "area_code string, area_name string, region_code string"

INPUT_SCHEMAS = {
    "raw_cells": RAW_CELLS_SCHEMA,
    "cell_feed": CELL_FEED_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "catalog_members": CATALOG_MEMBERS_SCHEMA,
    "basket_weights": BASKET_WEIGHTS_SCHEMA,
    "labour_cells": LABOUR_CELLS_SCHEMA,
    "survey_areas": SURVEY_AREAS_SCHEMA,
}
