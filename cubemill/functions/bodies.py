"""Parse API response bodies with explicit schemas. Malformed JSON never fails a job."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_values,
    size,
    struct,
    transform,
    when,
)

from cubemill.functions.arrays import evaluate_once
from cubemill.protocol import CELL_FIELDS

_RESULT_SCHEMA = "struct<STATUS: int, ERROR_MSG: string>"
_ENVELOPE_SCHEMA = f"struct<RESULT: {_RESULT_SCHEMA}>"
_METADATA_SCHEMA = (
    "GET_META_INFO struct<METADATA_INF: struct<CLASS_INF: struct<CLASS_OBJ: string>>>"
)
_DIMENSION_SCHEMA = "struct<`@id`: string, CLASS: string>"
_MEMBER_SCHEMA = "struct<`@code`: string, `@name`: string, `@parentCode`: string>"
_PAGINATION_SCHEMA = "struct<NEXT_KEY: string, TOTAL_NUMBER: string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}
_UNREADABLE_CURSOR = -1
# Cursor values, in addition to 0, that mark the last page.
_EMPTY_CURSORS = ("", "false", "0.0", "[]", "{}")
# Random field name that cannot collide with response content.
_SENTINEL = f"m{uuid.uuid4().hex}"


def parse_envelope_result(body: Column) -> Column:
    """Extract ``RESULT`` from the body's first top-level key, regardless of the key's name.

    The struct has ``STATUS`` (null unless it is an unquoted integer) and ``ERROR_MSG``. The struct
    itself is null only if the body is not valid JSON.
    """
    empty_result = struct(lit(None), lit(None)).cast(_RESULT_SCHEMA)

    def extract_from_envelope(document: Column) -> Column:
        return coalesce(get(map_values(document), 0)["RESULT"], empty_result)

    def extract_from_string_map(document: Column) -> Column:
        envelope = from_json(get(map_values(document), 0), _ENVELOPE_SCHEMA)
        return coalesce(envelope["RESULT"], empty_result)

    # The first schema matches nearly every body. The permissive fallbacks run only if it fails.
    return coalesce(
        transform(
            _parse_json_strict(body, f"map<string, {_ENVELOPE_SCHEMA}>"),
            extract_from_envelope,
        ),
        transform(
            _parse_json_strict(body, "map<string, string>"), extract_from_string_map
        ),
        transform(_parse_json_strict(body, "string"), lambda _: empty_result),
    )[0]


def parse_as_array(json_text: Column, element_type: str) -> Column:
    """Parse JSON as an array of ``element_type``, wrapping a single object in an array."""
    return from_json(json_text, f"array<{element_type}>")


def parse_dimensions(body: Column) -> Column:
    """Parse a metadata body's dimensions into structs of ``@id`` and the unparsed ``CLASS``."""
    dimensions_json = from_json(body, _METADATA_SCHEMA)["GET_META_INFO"][
        "METADATA_INF"
    ]["CLASS_INF"]["CLASS_OBJ"]
    return parse_as_array(dimensions_json, _DIMENSION_SCHEMA)


def members(dimension: Column) -> Column:
    """Parse a dimension's members into structs of ``code``, ``member_name`` and ``parent_code``."""
    output_schema = (
        "array<struct<code: string, member_name: string, parent_code: string>>"
    )
    return parse_as_array(dimension["CLASS"], _MEMBER_SCHEMA).cast(output_schema)


def page(body: Column, columns: Iterable[str] = tuple(CELL_FIELDS)) -> Column:
    """Parse a data response into a struct of ``cells``, ``next_key`` and ``total_cells``.

    ``cells`` holds the selected ``columns`` of each cell, and is null if the page has no ``VALUE``.
    ``next_key`` is 0 on the last page, and negative if the cursor is not an integer.
    """
    columns = list(columns)
    source_schema = (
        "struct<"
        + ", ".join(f"`{CELL_FIELDS[name]}`: string" for name in columns)
        + ">"
    )
    output_schema = (
        "array<struct<" + ", ".join(f"{name}: string" for name in columns) + ">>"
    )
    single_cell_array = evaluate_once(
        _parse_statistical_data(body, source_schema)["DATA_INF"]["VALUE"],
        lambda cell: when(cell.isNotNull(), array(cell)),
    )

    def build_page_struct(data: Column) -> Column:
        raw_cursor = data["RESULT_INF"]["NEXT_KEY"]
        cursor = when(
            ~raw_cursor.isin(*_EMPTY_CURSORS), raw_cursor.try_cast("bigint")
        ).otherwise(0)
        return struct(
            coalesce(data["DATA_INF"]["VALUE"], single_cell_array)
            .cast(output_schema)
            .alias("cells"),
            coalesce(cursor, lit(_UNREADABLE_CURSOR)).alias("next_key"),
            data["RESULT_INF"]["TOTAL_NUMBER"].try_cast("bigint").alias("total_cells"),
        )

    return evaluate_once(
        _parse_statistical_data(body, f"array<{source_schema}>"), build_page_struct
    )


def _parse_statistical_data(body: Column, value_type: str) -> Column:
    data_schema = f"struct<RESULT_INF: {_PAGINATION_SCHEMA}, DATA_INF: struct<VALUE: {value_type}>>"
    parsed = from_json(body, f"GET_STATS_DATA struct<STATISTICAL_DATA: {data_schema}>")
    return parsed["GET_STATS_DATA"]["STATISTICAL_DATA"]


def _parse_json_strict(body: Column, document_type: str) -> Column:
    """Return a one-element array if ``body`` is exactly one JSON value of this type, else null.

    ``from_json`` ignores trailing content after the first value. To detect it, the body is wrapped
    in a two-element array that is keyed by a random sentinel and ends with it. The wrapper check
    fails if the body has no value, has multiple values or closes the array itself.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), body, lit(f',{{"{_SENTINEL}":null}}]}}')
    )
    schema = f"{_SENTINEL} array<{document_type}>, unread string"

    def unwrap_if_valid(parsed: Column) -> Column:
        elements = parsed[_SENTINEL]
        is_intact = (size(elements) == 2) & get(elements, 1).cast("string").contains(
            _SENTINEL
        )
        return when(parsed["unread"].isNull() & is_intact, F.slice(elements, 1, 1))

    return evaluate_once(
        from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid
    )
