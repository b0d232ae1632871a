"""Offline source for the paginated API, backed by landed responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from cubemill.operators.runs import COMPLETE, audit_runs, chain_cells, with_headers
from cubemill.protocol import DATA_ENDPOINT
from cubemill.schemas import CODE_COLUMNS_DDL, RUN_KEY
from cubemill.scope import Scope


class LandedResponseReader:
    """Read cubes from landed responses using an API client's pagination and retry rules.

    All retryable failures of a request share a limit of five attempts, fatal responses are never
    retried, and a run with incomplete pagination returns no cells. Unlike a client, this reader
    distributes a run's pages across the cluster. For the live API, see
    :mod:`cubemill.sources.datasource`.
    """

    SCHEMA = (
        f"dataset_id bigint, run_at timestamp, cell_no bigint, {CODE_COLUMNS_DDL}, "
        "value_raw string, unit string"
    )

    def __init__(self, responses: DataFrame):
        self._responses = responses
        # Reads do not need metadata, so decode only the bodies of data responses.
        data_body = when(col("endpoint") == DATA_ENDPOINT, col("body"))
        self._audit = audit_runs(with_headers(responses.withColumn("body", data_body)))

    def read(self, scope: Scope | None = None) -> DataFrame:
        """Return the cells of all complete runs, filtered by the code lists of ``scope``.

        ``cell_no`` is the cell's position in the full run, regardless of scope.
        """
        complete_runs = self._audit.runs.filter(col("chain_state") == COMPLETE).select(
            *RUN_KEY
        )
        cells = chain_cells(self._responses, self._audit.pages, complete_runs)
        return cells.filter((scope or Scope()).keeps()).to(
            StructType.fromDDL(self.SCHEMA)
        )

    def chains(self) -> DataFrame:
        """Return the pagination state, stop position and counts of each run that requested data."""
        return self._audit.runs.filter(col("data_requests") > 0).select(
            *RUN_KEY,
            "chain_state",
            "stop_position",
            "chain_pages",
            "chain_cells",
            "stray_pages",
        )

    def failed_runs(self) -> DataFrame:
        """Return the runs excluded by :meth:`read`, with pagination state and stop position."""
        failed = self._audit.runs.filter(col("chain_state") != COMPLETE)
        return failed.select(*RUN_KEY, "chain_state", "stop_position")
