"""Base class for file-based streaming jobs, and stateful stream deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from katauti import storage
from katauti.errors import MissingInputError
from katauti.schemas import Table
from katauti.sinks.tables import OutputFolder

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task. Using an aggregation instead combines
    duplicates before the shuffle; a key is new when its min and max batch timestamps are equal. The batch timestamp
    comes from the checkpoint, so replaying a batch produces the same rows.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(*keys)
        .agg(is_new, *aggregates)
        .where("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is already configured. State is never evicted, so it is kept off-heap."""
    configured_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY, None)
    if configured_provider is None:
        spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE_PROVIDER)
    try:
        yield
    finally:
        if configured_provider is None:
            spark.conf.unset(STATE_STORE_PROVIDER_KEY)


@dataclass
class StreamJob(ABC):
    """Base class for streaming jobs that read files from ``source`` and write tables under ``output``.

    Attributes:
        read_options: Options for Spark's file source, such as ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``.
    """

    spark: SparkSession
    source: str
    output: str
    read_options: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    @property
    def folder(self) -> OutputFolder:
        return OutputFolder(self.spark, self.output)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`process`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write the results. Must be idempotent, as a restart may replay the batch.

        A stateful stream must read its batch exactly once and runs with adaptive query execution disabled, so it
        should stage the batch into ``self.spark`` before any further processing.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="1 minute"``. Defaults to ``availableNow``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with storage.releasing_scratch(self.spark):
                self.process(batch_df, batch_id)

        writer = (
            self.stream().writeStream.outputMode("update").foreachBatch(process_batch)
        )
        with _default_to_rocksdb_state_store(self.spark):
            return writer.trigger(**trigger or {"availableNow": True}).start(
                checkpointLocation=self.folder.path("_checkpoint")
            )

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()

    def require_source(self) -> None:
        if not storage.exists(self.spark, self.source):
            raise MissingInputError(f"There is no feed at {self.source}.")

    def read_source(self, table: Table) -> DataFrame:
        """Read ``source``, a Parquet directory or single file, as a stream with the table's declared schema."""
        self.require_source()
        location = self.source
        if storage.is_file(self.spark, location):
            # The file source only accepts a single file if its path is a glob pattern.
            parent, _, name = storage.qualify_location(self.spark, location).rpartition(
                "/"
            )
            location = f"{parent}/{{{name}}}"
        options = {**UNLIMITED_FILE_AGE_OPTIONS, **self.read_options}
        return (
            self.spark.readStream.schema(table.ddl).options(**options).parquet(location)
        )
