"""Exactly-once Parquet sinks. Each micro-batch writes to its own subfolder, which is overwritten on replay."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from katauti import storage
from katauti.operators.joins import semi_join, lacking_key, get_latest_per_key
from katauti.sinks.tables import OutputFolder
from katauti.sources.tables import empty_table

# Compact an upsert table into a full snapshot every this many batches, to bound how many batches a read must merge.
COMPACT_EVERY = 16

# Upsert table rows are sorted by key hash bucket, so that a scan for a few keys can skip most of the data.
NUM_KEY_BUCKETS = 4096


def _cast_to_schema(rows: DataFrame, columns: str) -> DataFrame:
    casts = (
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in StructType.fromDDL(columns)
    )
    return rows.selectExpr(*casts)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch. ``columns`` is its schema as a DDL string."""

    folder: OutputFolder
    name: str
    columns: str

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows and return them as read back from storage."""
        return self.folder.write(
            self._part(batch_id), _cast_to_schema(rows, self.columns)
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        names = storage.list_child_names(self.folder.spark, self.folder.path(self.name))
        last_batch_id = max(
            (
                int(name.removeprefix("batch="))
                for name in names
                if name.startswith("batch=")
            ),
            default=0,
        )
        return self.read_batches(
            range(
                last_batch_id + 1
                if self.folder.has(self._part(last_batch_id))
                else last_batch_id
            )
        )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        spark = self.folder.spark
        paths = [self.folder.path(self._part(batch_id)) for batch_id in batch_ids]
        return (
            spark.read.schema(self.columns).parquet(*paths)
            if paths
            else empty_table(spark, self.columns)
        )

    def _part(self, batch_id: int) -> str:
        return f"{self.name}/batch={batch_id}"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key. Batches write only changed rows, and reads take the latest per key.

    Batches are written to a fixed-size ring buffer of folders, each overwriting a slot that a full snapshot has
    superseded. Neither storage size nor the number of folders a batch reads grows with the number of batches.
    """

    folder: OutputFolder
    name: str
    columns: str
    keys: Sequence[str]

    def read(self, before_batch_id: int | None = None) -> DataFrame:
        """Return the table as of the last committed batch, or as it was before ``before_batch_id`` if given."""
        return self._latest(
            self._history(
                self._batch_count() if before_batch_id is None else before_batch_id
            )
        )

    def rows_for(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Look up the rows for the keys in ``keys_df`` as they were before this batch. ``keys_df`` is read twice."""
        history_df = self._history(batch_id)
        if batch_id > COMPACT_EVERY:
            buckets = keys_df.agg(collect_set(self._bucket())).first()[0]
            history_df = history_df.where(
                f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
        return self._latest(semi_join(history_df, keys_df, self.keys))

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        rows = _cast_to_schema(rows, self.columns)
        if batch_id and batch_id % COMPACT_EVERY == 0:
            rows = rows.unionByName(
                lacking_key(self.read(batch_id), rows, self.keys)
            ).repartition(self._bucket())
        output_df = rows.withColumns(
            {"bucket": self._bucket(), "batch": lit(batch_id).cast("bigint")}
        )
        self.folder.write(
            self._part(batch_id), output_df.sortWithinPartitions("bucket")
        )
        storage.write_marker(self.folder.spark, self._marker(batch_id), str(batch_id))

    def plus(self, deltas_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored totals plus the summed deltas for each key in ``deltas_df``."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in deltas_df.columns
            if name not in self.keys
        ]
        deltas_df = storage.stage(
            deltas_df.groupBy(*self.keys).agg(*sum_exprs), "changes", self.folder.spark
        )
        existing_df = self.rows_for(deltas_df, batch_id).select(deltas_df.columns)
        return deltas_df.unionByName(existing_df).groupBy(*self.keys).agg(*sum_exprs)

    def _bucket(self) -> Column:
        return pmod(
            xxhash64(*(col(key).cast("string") for key in self.keys)), NUM_KEY_BUCKETS
        ).cast("int")

    def _part(self, batch_id: int) -> str:
        return f"{self.name}/slot-{batch_id % (2 * COMPACT_EVERY)}"

    def _marker(self, batch_id: int) -> str:
        return self.folder.path(f"{self._part(batch_id)}/_batch")

    def _batch_count(self) -> int:
        markers = (
            storage.read_marker(self.folder.spark, self._marker(slot))
            for slot in range(2 * COMPACT_EVERY)
        )
        return max((int(marker) + 1 for marker in markers if marker), default=0)

    def _history(self, before_batch_id: int) -> DataFrame:
        spark = self.folder.spark
        columns = f"{self.columns}, bucket int, batch bigint"
        snapshot_batch_id = max(0, before_batch_id - 1) // COMPACT_EVERY * COMPACT_EVERY
        paths = [
            self.folder.path(self._part(batch_id))
            for batch_id in range(snapshot_batch_id, before_batch_id)
        ]
        return (
            spark.read.schema(columns).parquet(*paths)
            if paths
            else empty_table(spark, columns)
        )

    def _latest(self, history_df: DataFrame) -> DataFrame:
        return get_latest_per_key(history_df.drop("bucket"), self.keys, "batch").drop(
            "batch"
        )
