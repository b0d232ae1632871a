"""Spark data source for ad hoc API queries on a few datasets, without landing the responses.

::

    register_service(spark, Client(HttpTransport(url)))
    cells_df = spark.read.format("paged_cube").option("datasets", "17,42").load()
    cells_df.where("tab_code = '1' AND time_code IN ('2026000505', '2026000606')").show()

Equality and ``IN`` filters on code columns are pushed down as request parameters. Reads are
partitioned by dataset and by batches of 12 requested months. For many datasets, use
:mod:`cubemill.sources.extract`.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
)
from pyspark.sql.types import StructType

from cubemill import protocol
from cubemill.cluster import register_pickle_by_value
from cubemill.schemas import CODE_COLUMNS_DDL
from cubemill.sources.client import Client, body_status

SCHEMA = f"dataset_id bigint, {CODE_COLUMNS_DDL}, value_raw string, unit string"
_MONTHS_PER_TASK = 12


class ServiceError(RuntimeError):
    """Raised when a dataset cannot be fully read from the API."""


def register_service(
    spark: SparkSession, client: Client, name: str = "paged_cube"
) -> None:
    """Register a data source called ``name``, backed by ``client``, and enable filter pushdown."""

    class PagedCube(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return _CubeReader(
                client,
                [int(dataset_id) for dataset_id in self.options["datasets"].split(",")],
            )

    register_pickle_by_value()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedCube)


@dataclass
class _CubePartition(InputPartition):
    dataset_id: int
    code_lists: dict[str, str]


class _CubeReader(DataSourceReader):
    def __init__(self, client: Client, datasets: Sequence[int]):
        self.client = client
        self.datasets = datasets
        self.codes: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            if isinstance(condition, (EqualTo, In)):
                column = condition.attribute[0]
                values = (
                    condition.value if isinstance(condition, In) else [condition.value]
                )
                if column in protocol.CODE_PARAMETERS and all(values):
                    self.codes[column] = self.codes.get(column, set(values)) & set(
                        values
                    )
        # Pushdown only reduces the data fetched; Spark still applies every filter after the scan.
        return filters

    def partitions(self) -> list[_CubePartition]:
        if not all(self.codes.values()):
            return []
        code_lists = {
            column: ",".join(sorted(codes)) for column, codes in self.codes.items()
        }
        months = sorted(self.codes.get("time_code", ()))
        month_batches = [
            {"time_code": ",".join(months[start : start + _MONTHS_PER_TASK])}
            for start in range(0, len(months), _MONTHS_PER_TASK)
        ]
        return [
            _CubePartition(dataset_id, code_lists | month_batch)
            for dataset_id in self.datasets
            for month_batch in month_batches or [{}]
        ]

    def read(self, partition: _CubePartition | None) -> Iterator[pa.RecordBatch]:
        position = protocol.FIRST_POSITION
        while partition and position:
            cells, position = self._page(partition, position)
            columns = {"dataset_id": pa.repeat(partition.dataset_id, len(cells))}
            for name, key in protocol.CELL_FIELDS.items():
                columns[name] = pa.array(
                    [_to_string(cell.get(key)) for cell in cells], pa.string()
                )
            yield pa.record_batch(columns)

    def _page(self, partition: _CubePartition, position: int) -> tuple[list[dict], int]:
        """The cells of the page at ``position``, and the next position, or 0 after the last."""
        *_, last_attempt = self.client.attempts(
            protocol.DATA_ENDPOINT, partition.dataset_id, position, partition.code_lists
        )
        error_context = f"dataset {partition.dataset_id}, position {position}"
        if last_attempt.outcome != protocol.OK:
            raise ServiceError(
                f"{error_context}: attempt {last_attempt.number} was {last_attempt.outcome} "
                f"(HTTP {last_attempt.http_status}, status {body_status(last_attempt.body)})"
            )
        data = _get_nested(
            json.loads(last_attempt.body), "GET_STATS_DATA", "STATISTICAL_DATA"
        )
        cells = _get_nested(data, "DATA_INF", "VALUE")
        cursor = int(_get_nested(data, "RESULT_INF", "NEXT_KEY") or 0)
        if cells is None and body_status(last_attempt.body) != protocol.STATUS_NO_DATA:
            raise ServiceError(f"{error_context}: the page has no values")
        if cursor and cursor <= position:
            raise ServiceError(f"{error_context}: the cursor leads back to {cursor}")
        return [cells] if isinstance(cells, dict) else cells or [], cursor


def _to_string(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _get_nested(document: dict | None, *path: str) -> object:
    for key in path:
        document = (document or {}).get(key)
    return document
