"""Builders for small test DataFrames and API responses. All values and labels are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cubemill import schemas
from cubemill.functions.timecodes import monthly_code

MARCH, APRIL, MAY, JUNE, JULY = (datetime(2026, month, 1) for month in range(3, 8))
JANUARY_CODE = "2026000101"
FEBRUARY_CODE = "2026000202"

_DEFAULT_KEY = {
    "dataset_id": 1,
    "tab_code": "1",
    "area_code": "00000",
    "category_code": "0002",
    "time_code": JANUARY_CODE,
}


def frame(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()),
        key=lambda row: [(field is not None, field) for field in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_raw_cell(value, **fields):
    number = None if value is None else Decimal(str(value))
    text = "***" if value is None else str(value)
    return {
        **_DEFAULT_KEY,
        "value": number,
        "value_raw": text,
        "loaded_at": APRIL,
        **fields,
    }


def series(monthly_values, first_year=2020, **fields):
    """Build monthly raw rows starting in January. None gives a null value; ``...`` skips a month."""
    return [
        make_raw_cell(
            value, time_code=monthly_code(first_year + i // 12, i % 12 + 1), **fields
        )
        for i, value in enumerate(monthly_values)
        if value is not ...
    ]


def raw(spark, *rows):
    return frame(spark, schemas.RAW_CELLS_SCHEMA, rows)


def delivery(feed_id, text, run_at=MAY, **fields):
    feed_fields = {
        "feed_id": feed_id,
        "run_at": run_at,
        "received_at": run_at,
        "value_raw": text,
    }
    return {**_DEFAULT_KEY, **feed_fields, **fields}


def feed(spark, *rows):
    return frame(spark, schemas.CELL_FEED_SCHEMA, rows)


def cell(text, **codes):
    dimension_codes = {
        "tab": "1",
        "area": "00000",
        "cat01": "0002",
        "time": JANUARY_CODE,
        **codes,
    }
    return {
        **{
            f"@{name}": code
            for name, code in dimension_codes.items()
            if code is not None
        },
        "$": text,
    }


def make_status_body(status, key="GET_STATS_DATA"):
    return json.dumps({key: {"RESULT": {"STATUS": status, "ERROR_MSG": "as it went"}}})


def make_page_body(cells, next_key=None, total=None):
    pagination = {"NEXT_KEY": next_key, "TOTAL_NUMBER": total}
    data = {"RESULT_INF": pagination, "DATA_INF": {"VALUE": cells}}
    return json.dumps(
        {"GET_STATS_DATA": {"RESULT": {"STATUS": 0}, "STATISTICAL_DATA": data}}
    )


def make_metadata_body(dimensions):
    content = {
        "RESULT": {"STATUS": 0},
        "METADATA_INF": {"CLASS_INF": {"CLASS_OBJ": dimensions}},
    }
    return json.dumps({"GET_META_INFO": content})


def make_monthly_metadata_body(*codes):
    months = [{"@code": code, "@name": f"{code[:4]}年{code[-2:]}月"} for code in codes]
    measure = {"@id": "tab", "CLASS": {"@code": "2", "@name": "前月比"}}
    return make_metadata_body([measure, {"@id": "time", "CLASS": months}])


def response(body, run_at=MAY, **fields):
    request_fields = {
        "dataset_id": 1,
        "run_at": run_at,
        "endpoint": "getStatsData",
        "start_position": 1,
    }
    response_fields = {
        "attempt": 1,
        "http_status": 200,
        "body": body,
        "received_at": run_at,
    }
    return {**request_fields, **response_fields, **fields}


def run(*pages, months=(JANUARY_CODE, FEBRUARY_CODE), **fields):
    """Build the API responses for a complete run: metadata, then one page per list of cells."""
    response_rows = [
        response(make_monthly_metadata_body(*months), endpoint="getMetaInfo", **fields)
    ]
    position = 1
    for page_number, cells in enumerate(pages, start=1):
        next_key = position + len(cells) if page_number < len(pages) else None
        response_rows.append(
            response(make_page_body(cells, next_key), start_position=position, **fields)
        )
        position = next_key
    return response_rows


def responses(spark, *rows):
    return frame(spark, schemas.API_RESPONSES_SCHEMA, rows)


def minutes_after(timestamp, minutes, **timedelta_kwargs):
    return timestamp + timedelta(minutes=minutes, **timedelta_kwargs)
