"""Key-based inserts, upserts and deletes on a plain partitioned Spark table.

Parquet does not support ``MERGE``, ``DELETE`` or constraints, so constraints are validated before
writing and changes use a dynamic overwrite of the affected partitions. Spark stages the new files
and commits them after all tasks succeed, so lost executors and failed jobs leave the table
unchanged. The commit itself is not atomic: use one writer at a time.
"""

import hashlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, lead, lit
from pyspark.sql.types import StructType

from cubemill.cluster import cached, truncate_lineage, default_settings
from cubemill.functions.literals import isin_literals, sql_literal
from cubemill.operators.checks import CheckFailed
from cubemill.operators.joins import join_lookup, anti_join
from cubemill.warehouse.comments import column_definitions
from cubemill.warehouse.folders import Folder
from cubemill.warehouse.layouts import Layout, Partition

# A partition is fragmented when its file count exceeds _SPARE_FILES plus one per _FILE_BYTES.
# Even a full task of cells writes a file of only a few megabytes.
_SPARE_FILES, _FILE_BYTES = 2, 1024 * 1024

# With one open writer per partition, a task does not need to buffer and sort all of its rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Spark defaults to the binary INT96 format, which is converted and hashed for every row.
_TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@dataclass(frozen=True)
class BatchProfile:
    """Batch statistics: row count, affected partitions and null counts by column."""

    rows: int
    partitions: set[Partition]
    nulls: Mapping[str, int]


class KeyedTable:
    """A catalog table with one row per key, partitioned according to its :class:`Layout`."""

    def __init__(self, spark: SparkSession, name: str, location: str, layout: Layout):
        self.spark = spark
        self.name = name
        self.location = location
        self.layout = layout
        self._schema = StructType.fromDDL(layout.columns)
        self._partitioning = layout.partitioning()
        self._folder = Folder(spark, location)

    def create_if_absent(self) -> "KeyedTable":
        """Register the table and recover its existing partitions, listing only directories."""
        self._folder.create_if_absent()
        self._refuse_other_layouts()
        options = {
            **self._statistics(),
            **self.layout.options,
            "partitionOverwriteMode": "dynamic",
        }
        options_sql = ", ".join(
            f"`{name}` {sql_literal(value)}" for name, value in options.items()
        )
        partition_columns = ", ".join(f"{column} int" for column in self._partitioning)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({column_definitions(self._schema)}) "
            f"USING {self.layout.file_format} OPTIONS ({options_sql}) "
            f"PARTITIONED BY ({partition_columns}) LOCATION {sql_literal(self.location)} "
            f"COMMENT {sql_literal(self.layout.description)}"
        )
        with default_settings(self.spark, {"spark.sql.hive.gatherFastStats": "false"}):
            self.spark.catalog.recoverPartitions(self.name)
        return self

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table from the catalog, optionally filtered to ``partitions``."""
        df = self._stored() if partitions is None else self.whole_rows(partitions)
        return df.drop(*self._partitioning, *self.layout.bookkeeping)

    def whole_rows(self, partitions: Collection[Partition]) -> DataFrame:
        """Read ``partitions`` including internal columns, so that rows can be written back."""
        return self._stored().filter(self._is_in(partitions))

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the table partitions that the rows of ``df`` map to."""
        return self.read(self._partitions_of(df))

    def partitions(self) -> list[Partition]:
        """List every partition ever written. The count is bounded by periods times buckets."""
        paths = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [
            tuple(int(spec.split("=")[1]) for spec in path.split("/"))
            for (path,) in paths
        ]

    def versions(self) -> dict[Partition, str]:
        """Return a hash of each partition's file names, which changes whenever it is written."""

        def hash_file_names(partition: Partition) -> str:
            file_names = self._folder.names("/".join(self._steps(partition)))
            return hashlib.blake2b(
                " ".join(file_names).encode(), digest_size=8
            ).hexdigest()

        return {
            partition: hash_file_names(partition) for partition in self.partitions()
        }

    def check(
        self,
        batch: DataFrame,
        null_count_columns: Sequence[str] = (),
        is_grouped: bool = False,
    ) -> BatchProfile:
        """Profile a batch in one pass; raise :class:`CheckFailed` on null or duplicate keys.

        Nulls are counted in the key columns, required columns and ``null_count_columns``. Set
        ``is_grouped`` if the batch is already grouped by key: its keys are then unique, so the
        shuffle for the duplicate check is skipped.
        """
        return self._profile(self._conform(batch), null_count_columns, is_grouped)

    def append(self, df: DataFrame) -> None:
        """Append rows without validation. AQE splits large partitions across tasks."""
        self._insert(
            self._conform(df).hint("rebalance", *self._partitioning), overwrite=False
        )

    def insert_new(self, batch: DataFrame) -> BatchProfile:
        """Validate the batch and insert only rows with new keys. This operation is idempotent.

        The batch is read twice, so cache it if it is expensive to compute.
        """
        profile = self.check(batch)
        if profile.rows:
            existing = self.whole_rows(profile.partitions)
            self.append(
                batch
                if existing.isEmpty()
                else anti_join(batch, existing, self.layout.key)
            )
        return profile

    def upsert(
        self, batch: DataFrame, newest_by: Sequence[str] = (), is_grouped: bool = False
    ) -> BatchProfile:
        """Validate the batch, insert new keys and replace matching rows, including with nulls.

        An existing row is kept if it sorts after the incoming row on the ``newest_by`` columns.
        Invalid or empty batches write nothing. Only affected partitions are read and rewritten, and
        in a table with dataset buckets only the datasets present in the batch are shuffled.
        """
        with Folder.temporary(self.spark) as temp_dir:
            incoming = self._stage(self._conform(batch), f"{temp_dir}/batch")
            profile = self._profile(incoming, self._schema.names, is_grouped)
            if overlapping_partitions := profile.partitions & set(self.partitions()):
                rows_to_merge, rows_to_copy = self._split_stored(
                    incoming, overlapping_partitions
                )
                merged = self._merge(rows_to_merge, incoming, newest_by)
                self._insert(merged.unionByName(rows_to_copy), overwrite=True)
            elif profile.rows:
                self._overwrite(incoming, emptied=set())
        return profile

    def delete(self, condition: Column) -> int:
        """Delete rows where ``condition`` is true and return the number deleted."""
        counts = (
            self._stored()
            .filter(condition)
            .groupBy(*self._partitioning)
            .count()
            .collect()
        )
        partitions = {row[:-1] for row in counts}
        self.replace(
            partitions, self.whole_rows(partitions).filter(~condition.eqNullSafe(True))
        )
        return sum(row[-1] for row in counts)

    def replace(self, partitions: Collection[Partition], df: DataFrame) -> None:
        """Overwrite ``partitions`` with their rows from ``df``, truncating any that have none."""
        if partitions:
            incoming = self._conform(df).filter(self._is_in(partitions))
            self._overwrite(
                incoming, emptied=set(partitions) - self._partitions_of(incoming)
            )

    def reconcile(
        self, partitions: Collection[Partition], df: DataFrame
    ) -> list[Partition]:
        """Like :meth:`replace`, but overwrite only the changed partitions and return them."""
        df = self._conform(df).filter(self._is_in(partitions))
        if set(partitions).isdisjoint(self.partitions()):
            # There is no existing data to compare against, so write directly.
            self._overwrite(df, emptied=set())
            return sorted(set(partitions).intersection(self.partitions()))
        with cached(df) as incoming:
            new = self._checksums(incoming)
            old = self._checksums(self.whole_rows(partitions))
            if changed := {partition for partition, _ in new.items() ^ old.items()}:
                self._overwrite(
                    incoming.filter(self._is_in(changed)), emptied=changed - new.keys()
                )
        return sorted(changed)

    def _stage(self, df: DataFrame, location: str) -> DataFrame:
        """Materialize ``df`` to Parquet, which is cheaper than caching and uses no memory."""
        spark = df.sparkSession
        with default_settings(spark, _TIMESTAMP_MICROS_CONF):
            df.write.options(**self._statistics()).parquet(location)
        return spark.read.schema(df.schema).parquet(location)

    def _profile(
        self, conformed: DataFrame, null_count_columns: Sequence[str], is_grouped: bool
    ) -> BatchProfile:
        key = self.layout.key
        columns = list(
            dict.fromkeys([*key, *self.layout.required, *null_count_columns])
        )
        predicates = {
            "rows": "true",
            **{f"null_{name}": f"{name} IS NULL" for name in columns},
        }
        flags = (
            f"bigint({predicate}) AS {name}" for name, predicate in predicates.items()
        )
        sums = [expr(f"sum({name}) AS {name}") for name in predicates]
        key_stats = conformed.selectExpr(*self._partitioning, *key, *flags)
        if not is_grouped:
            key_stats = key_stats.groupBy(*self._partitioning, *key).agg(*sums)
        by_partition = key_stats.groupBy(*self._partitioning)
        partition_stats = by_partition.agg(count("*").alias("keys"), *sums).collect()
        totals = {
            name: sum(row[name] for row in partition_stats)
            for name in ("keys", *predicates)
        }
        null_counts = {name: totals[f"null_{name}"] for name in columns}
        violations = {
            f"a null {name}": null_counts[name]
            for name in (*key, *self.layout.required)
        }
        violations["a repeated key"] = totals["rows"] - totals["keys"]
        if errors := [
            f"{n} rows with {violation}" for violation, n in violations.items() if n
        ]:
            raise CheckFailed(f"{self.name} refuses the batch: {', '.join(errors)}")
        affected_partitions = {
            row[: len(self._partitioning)] for row in partition_stats
        }
        return BatchProfile(totals["rows"], affected_partitions, null_counts)

    def _split_stored(
        self, incoming: DataFrame, partitions: set[Partition]
    ) -> tuple[DataFrame, DataFrame]:
        """Split existing rows into those to merge with the batch and those to copy unchanged.

        Fragmented partitions are merged in full, which compacts them and limits file count growth.
        """
        existing = self.whole_rows(partitions)
        if not self.layout.dataset_buckets:
            return existing, existing.limit(0)
        incoming_datasets = incoming.select(
            "dataset_id", lit(True).alias("is_sent")
        ).distinct()
        joined = join_lookup(
            existing, truncate_lineage(incoming_datasets), ["dataset_id"], "left"
        )
        fragmented = [
            partition for partition in partitions if self._is_fragmented(partition)
        ]
        needs_merge = col("is_sent").isNotNull() | self._is_in(fragmented)
        return joined.filter(needs_merge).drop("is_sent"), joined.filter(
            ~needs_merge
        ).drop("is_sent")

    def _merge(
        self, existing: DataFrame, incoming: DataFrame, newest_by: Sequence[str]
    ) -> DataFrame:
        """Return the latest row per key by ``newest_by``, preferring the incoming row on ties.

        A single range shuffle co-locates matching keys, balances tasks despite partition skew, and
        leaves each file sorted by key, which enables data skipping with Parquet statistics.
        """
        merge_keys = [*self._partitioning, *self.layout.key]
        key_window = Window.partitionBy(*merge_keys).orderBy(*newest_by, "is_incoming")
        return (
            existing.withColumn("is_incoming", lit(False))
            .unionByName(incoming.withColumn("is_incoming", lit(True)))
            .repartitionByRange(*merge_keys)
            .withColumn("wins", lead("is_incoming").over(key_window).isNull())
            .filter("wins")
            .drop("is_incoming", "wins")
        )

    def _overwrite(self, df: DataFrame, emptied: set[Partition]) -> None:
        self._insert(df.hint("rebalance", *self._partitioning), overwrite=True)
        # Dynamic overwrite skips partitions that receive no rows, so truncate them explicitly.
        empty_query = f"SELECT {', '.join('NULL' for _ in self._schema)} WHERE false"
        for partition in sorted(emptied & set(self.partitions())):
            spec = ", ".join(self._steps(partition))
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({spec}) {empty_query}"
            )

    def _statistics(self) -> dict[str, str]:
        """Return options that disable Parquet statistics for the unsorted, non-key columns."""
        non_key_columns = (
            name for name in self._schema.names if name not in self.layout.key
        )
        column_options = (
            f"parquet.column.statistics.enabled#{name}" for name in non_key_columns
        )
        return dict.fromkeys(
            ["parquet.size.statistics.enabled", *column_options], "false"
        )

    def _stored(self) -> DataFrame:
        return self.spark.table(self.name)

    def _is_in(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate for exactly ``partitions``, so Spark prunes before listing files."""
        period_col, *bucket_cols = self._partitioning
        in_period = isin_literals(
            period_col, sorted({partition[0] for partition in partitions})
        )
        if not bucket_cols:
            return in_period
        num_buckets = self.layout.dataset_buckets
        ids = sorted(
            period_id * num_buckets + bucket_id for period_id, bucket_id in partitions
        )
        return in_period & isin_literals(
            f"{period_col} * {num_buckets}L + {bucket_cols[0]}", ids
        )

    def _partitions_of(self, df: DataFrame) -> set[Partition]:
        return set(
            map(tuple, df.select(*self._partitioning.values()).distinct().collect())
        )

    def _checksums(self, df: DataFrame) -> dict[Partition, int]:
        # xxhash64 skips nulls, so include a null indicator for each column.
        fields = ", ".join(f"{name}, {name} IS NULL" for name in self._schema.names)
        checksums = df.groupBy(*self._partitioning).agg(
            expr(f"bit_xor(xxhash64({fields}))")
        )
        return {row[:-1]: row[-1] for row in checksums.collect()}

    def _steps(self, partition: Partition) -> list[str]:
        return [
            f"{column}={value}" for column, value in zip(self._partitioning, partition)
        ]

    def _is_fragmented(self, partition: Partition) -> bool:
        num_files, total_bytes = self._folder.usage("/".join(self._steps(partition)))
        return num_files > _SPARE_FILES + total_bytes // _FILE_BYTES

    def _refuse_other_layouts(self) -> None:
        """Raise if the first directory at any level does not match its partition column."""
        subdir = ""
        for column in self._partitioning:
            for name in self._folder.names(subdir)[:1]:
                subdir += f"/{name}"
                if not name.startswith(f"{column}="):
                    expected = ", ".join(self._partitioning)
                    raise ValueError(
                        f"{self.location}{subdir} is not partitioned by {expected}"
                    )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the table schema, and add the partition columns."""
        missing_columns = set(self.layout.bookkeeping) - set(df.columns)
        cast_exprs = (
            f"CAST({'NULL' if field.name in missing_columns else field.name} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._schema
        )
        return df.selectExpr(*cast_exprs).withColumns(self._partitioning)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        projected = df.selectExpr(*self._schema.names, *self._partitioning)
        with default_settings(
            df.sparkSession, _CONCURRENT_WRITERS_CONF | _TIMESTAMP_MICROS_CONF
        ):
            projected.write.insertInto(self.name, overwrite=overwrite)
        # Micro-batches write through a separate session, which does not refresh this one.
        self.spark.catalog.refreshTable(self.name)
