"""Read and write named Parquet tables in an output folder."""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat, count, desc, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from katauti import storage
from katauti.concurrency import run_concurrently
from katauti.errors import AuditError, MissingInputError
from katauti.functions.text import safe_file_name
from katauti.operators.joins import semi_join, lacking_key, union_by_name
from katauti.sinks import parts as part_files
from katauti.sources.files import list_folder_entries

cloudpickle.register_pickle_by_value(part_files)

SCHEMA_MARKER_FILE = "_schema.json"

# Marks a table whose partitions are read and written directly by tasks through Arrow.
PARTITIONS_MARKER_FILE = "_parts"

# Dynamic partition overwrite only replaces partitions that receive new rows. A partition that becomes empty therefore
# gets a tombstone row with this column set to true, which is filtered out on read.
VACATED = "_vacated"

# Maximum number of open file writers per task, one per partition value, before Spark falls back to sorting the rows.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 40


@contextmanager
def _disable_write_sorting(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers so partitioned writes skip the sort, unless already configured."""
    if spark.conf.get(OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)


@dataclass(frozen=True)
class OutputFolder:
    """An output folder with one subdirectory per table.

    A table's schema is saved alongside the data after all rows are written. The schema file acts as a completion
    marker and preserves the exact column types on read, even for empty or partitioned tables.
    """

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def claim(self, name: str) -> str:
        """Write an ownership marker if needed and return the table's path. Raise if the path exists without one."""
        path = self.path(name)
        parent, _, basename = path.rpartition("/")
        if not storage.exists(
            self.spark, marker_path := f"{parent}/.{basename}.claimed"
        ):
            if storage.exists(self.spark, path):
                raise AuditError(
                    f"{path} was not written by an audit, so it will not be replaced."
                )
            storage.write_marker(self.spark, marker_path, name)
        return path

    def has(self, name: str) -> bool:
        return self._schema(name) is not None

    def read(self, name: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read the table, optionally selecting ``columns``. Arrow-managed tables get column pruning only this way."""
        schema = self._schema(name)
        if schema is None:
            raise MissingInputError(
                f"There is no complete {name} table in {self.location}; run its step first."
            )
        if columns and self._in_parts(name):
            schema = StructType([schema[column] for column in columns])
        stored_df = self._open(name, schema)
        return stored_df.select(*columns) if columns else stored_df

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        counter: Observation | None = None,
    ) -> DataFrame:
        """Overwrite the table and read it back. If given, ``counter`` records the row count as the ``rows`` metric.

        Use ``partition_by`` for low-cardinality columns, such as the month: each task writes a file per value it sees.
        """
        with _disable_write_sorting(self.spark) if partition_by else nullcontext():
            self._store(name, df, partition_by, "static", counter)
        self._mark_complete(name, df.schema)
        return self._open(name, df.schema)

    def write_unless_empty(
        self, name: str, df: DataFrame, probe_df: DataFrame | None = None
    ) -> DataFrame:
        """Write the table only if it is non-empty or a previous run's output must be overwritten.

        ``probe_df`` is a cheaper DataFrame for the emptiness check. It must be empty if and only if ``df`` is.
        """
        if (
            not storage.exists(self.spark, self.path(name))
            and (df if probe_df is None else probe_df).isEmpty()
        ):
            return df.limit(0)
        return self.write(name, df)

    def write_report(
        self, tables: Mapping[str, DataFrame], skip_empty: Collection[str] = ()
    ) -> dict[str, DataFrame]:
        """Write several tables concurrently, using ``write_unless_empty`` for those listed in ``skip_empty``."""
        writes = (
            partial(
                self.write_unless_empty if name in skip_empty else self.write, name, df
            )
            for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def replace_parts(self, name: str, df: DataFrame, parts: DataFrame) -> DataFrame:
        """Overwrite the partitions listed in ``parts``, whose only column is the table's partition key.

        Other partitions are untouched, even if the write fails. Returns a lazy read of the full table.

        Spark commits every partition directory and lists every file on the driver, which takes far longer than
        processing the rows. Tasks therefore read and write partitions directly whenever Arrow supports the storage.
        """
        (key,), path = parts.columns, self.claim(name)
        location = storage.qualify_location(self.spark, path)
        if not storage.exists(self.spark, path) and part_files.can_open(location):
            storage.write_marker(self.spark, f"{path}/{PARTITIONS_MARKER_FILE}", key)
        schema = (
            self._write_parts(location, df, parts)
            if self._in_parts(name)
            else self._commit_parts(name, df, parts)
        )
        if self._schema(name) != schema:
            self._mark_complete(name, schema)
        return self._open(name, schema)

    def replace_all_parts(
        self, tables: Mapping[str, DataFrame], parts: DataFrame
    ) -> dict[str, DataFrame]:
        """Overwrite the same partitions in several tables concurrently."""
        writes = (
            partial(self.replace_parts, name, df, parts) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def _in_parts(self, name: str) -> bool:
        return storage.exists(self.spark, f"{self.path(name)}/{PARTITIONS_MARKER_FILE}")

    def _write_parts(
        self, location: str, df: DataFrame, parts: DataFrame
    ) -> StructType:
        """Write partitions with Arrow across all cores, since cost depends more on partition count than data size."""
        folder_col = part_files.FOLDER
        has_row_col = part_files.HAS_ROW
        rows = union_by_name(
            df.withColumn(has_row_col, lit(True)),
            parts.withColumn(has_row_col, lit(False)),
        )
        rows = rows.withColumn(
            folder_col,
            concat(lit(f"{parts.columns[0]}_folder="), safe_file_name(*parts.columns)),
        )
        rows = rows.repartition(self.spark.sparkContext.defaultParallelism, folder_col)
        rows = rows.sortWithinPartitions(folder_col, desc(has_row_col))
        rows.mapInArrow(
            partial(part_files.write_parts, location=location), parts.schema
        ).collect()
        return df.schema.toNullable()

    def _commit_parts(self, name: str, df: DataFrame, parts: DataFrame) -> StructType:
        """Use Spark's dynamic partition overwrite, for storage Arrow cannot access and for tables Spark created."""
        (key,), rows = parts.columns, df.withColumn(VACATED, lit(False))
        if storage.exists(self.spark, self.path(name)):
            rows, stored_df = storage.stage(rows, name), self._open(name, rows.schema)
            emptied_partitions = storage.stage(
                semi_join(lacking_key(parts, rows, [key]), stored_df, [key]),
                "vacated-parts",
            )
            rows = union_by_name(
                rows, emptied_partitions.withColumn(VACATED, lit(True))
            )
        # Rebalance to keep the file count per partition low and to split skewed partitions across tasks.
        rebalanced_df = rows.withColumn(f"{key}_folder", safe_file_name(key)).hint(
            "rebalance", f"{key}_folder"
        )
        self._store(name, rebalanced_df, [f"{key}_folder"], "dynamic")
        return rows.schema.toNullable()

    def _store(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        overwrite_mode: str,
        counter: Observation | None = None,
    ) -> None:
        if counter is not None:
            df = df.observe(counter, count("*").alias("rows"))
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.claim(name), partitionBy=list(partition_by) or None)

    def _mark_complete(self, name: str, schema: StructType) -> None:
        storage.write_marker(
            self.spark, f"{self.path(name)}/{SCHEMA_MARKER_FILE}", schema.json()
        )

    def _schema(self, name: str) -> StructType | None:
        schema_json = storage.read_marker(
            self.spark, f"{self.path(name)}/{SCHEMA_MARKER_FILE}"
        )
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None

    def _open(self, name: str, schema: StructType) -> DataFrame:
        if self._in_parts(name):
            location = storage.qualify_location(self.spark, self.path(name))
            read_partitions = partial(
                part_files.read_parts, location=location, schema=to_arrow_schema(schema)
            )
            return (
                list_folder_entries(self.spark, location)
                .where("is_folder")
                .mapInArrow(read_partitions, schema)
            )
        stored_df = self.spark.read.schema(schema).parquet(self.path(name))
        stored_df = (
            stored_df
            if stored_df.columns == schema.names
            else stored_df.selectExpr(*schema.names)
        )
        return (
            stored_df.where(f"NOT {VACATED}").drop(VACATED)
            if VACATED in schema.names
            else stored_df
        )


@dataclass(frozen=True)
class SnapshotTable:
    """A table whose next snapshot is derived from the previous one, such as the section cache.

    Writes are double-buffered: each snapshot overwrites the older of two copies, and its version marker is written
    last, so the current snapshot stays complete and readable if a write fails.
    """

    folder: OutputFolder
    name: str

    def read(self) -> DataFrame | None:
        version, active_copy = self._current()
        return self.folder.read(active_copy) if version else None

    def followed_by(self, df: DataFrame) -> DataFrame:
        """Return the union of the current snapshot, if any, and ``df``."""
        stored_df = self.read()
        return df if stored_df is None else stored_df.unionByName(df)

    def write(self, df: DataFrame) -> DataFrame:
        """Write the next snapshot and read it back."""
        version, active_copy = self._current()
        (inactive_copy,) = (copy for copy in self._copies() if copy != active_copy)
        stored_df = self.folder.write(inactive_copy, df)
        storage.write_marker(
            self.folder.spark, self._marker(inactive_copy), str(version + 1)
        )
        return stored_df

    def _copies(self) -> tuple[str, str]:
        return f"{self.name}/a", f"{self.name}/b"

    def _marker(self, copy: str) -> str:
        return self.folder.path(f"{copy}/_version")

    def _current(self) -> tuple[int, str]:
        """Return the latest version and the copy that holds it. The version is 0 if no snapshot exists yet."""
        markers = {
            copy: storage.read_marker(self.folder.spark, self._marker(copy))
            for copy in self._copies()
        }
        return max(
            ((int(version), copy) for copy, version in markers.items() if version),
            default=(0, self._copies()[1]),
        )
