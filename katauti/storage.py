"""File system helpers for shared storage, and staging tables that survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from katauti.errors import AuditError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_run_folders: dict[str | None, str] = {}
_run_folders_lock = threading.Lock()
_scoped_scratch_locations: ContextVar[list[str] | None] = ContextVar(
    "made_in_block", default=None
)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def has_files_with_extension(
    spark: SparkSession, location: str, extension: str
) -> bool:
    """Return whether a folder contains files with the given extension (non-recursive)."""
    file_system, path = _resolve_hadoop_path(spark, location)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
        f"*.{extension}"
    )
    return (
        file_system.isDirectory(path)
        and len(file_system.listStatus(path, glob_filter)) > 0
    )


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    file_system, path = _resolve_hadoop_path(spark, location)
    return (
        [status.getPath().getName() for status in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint of a file or folder, based on its size and modification time, for change detection."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return f"{location} absent"
    size = file_system.getContentSummary(path).getLength()
    return f"{location} {size} bytes at {file_system.getFileStatus(path).getModificationTime()}"


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    """Write a single-line marker file. The trailing newline lets readers detect partial writes."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the text written by :func:`write_marker`, or None if the file is missing or truncated."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else None


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory, valid until the application exits.

    Paths are placed in a per-application subfolder, and only that subfolder is deleted on exit. If no checkpoint
    directory is configured, local mode falls back to the system temp directory; on a cluster this raises an error.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise AuditError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    with _run_folders_lock:
        if checkpoint_dir not in _run_folders:
            run_folder = f"{checkpoint_dir or 'file://' + tempfile.gettempdir()}/katauti-{uuid.uuid4().hex}"
            file_system, path = _resolve_hadoop_path(spark, run_folder)
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)
            _run_folders[checkpoint_dir] = run_folder
    location = f"{_run_folders[checkpoint_dir]}/{label}-{uuid.uuid4().hex[:12]}"
    if (scratch_locations := _scoped_scratch_locations.get()) is not None:
        scratch_locations.append(location)
    return location


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch locations created inside the context on exit, so they do not accumulate in long-running jobs."""
    scratch_locations: list[str] = []
    token = _scoped_scratch_locations.set(scratch_locations)
    try:
        yield
    finally:
        _scoped_scratch_locations.reset(token)
        for location in scratch_locations:
            file_system, path = _resolve_hadoop_path(spark, location)
            file_system.delete(path, True)


def stage(df: DataFrame, label: str, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage and read it back.

    Unlike a checkpoint, the table is columnar and has size statistics, so downstream reads benefit from column pruning
    and Spark can decide whether to broadcast it. It is read with ``spark``, which defaults to ``df``'s session.
    """
    spark = spark or df.sparkSession
    location = new_scratch_location(spark, label)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
