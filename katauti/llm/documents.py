"""Shared helpers for document keys, pass-through columns and materializing intermediate tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct

from katauti.operators.joins import lookup
from katauti.storage import releasing_scratch, stage

# ``variant`` is a hash of the text, used to distinguish documents that share an id.
DOC_KEY = ["id", "variant"]
MAX_DOC_ID = 2**63 - 1

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _key() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("id"),
        F.hash("text").alias("variant"),
    ]


def select_keyed_text(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select the document key, the text (with null replaced by an empty string) and any extra ``columns``."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return docs.select(
        *_key(), text, *(value.alias(name) for name, value in columns.items())
    )


def wrap_documents(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid name collisions, and add its key and any extra ``columns``."""
    extra_columns = (value.alias(name) for name, value in columns.items())
    return docs.select(struct("*").alias("document"), *_key(), *extra_columns)


def unwrap_documents(
    wrapped_docs: DataFrame, result_columns: Mapping[str, Column]
) -> DataFrame:
    """Flatten the ``document`` struct and add ``result_columns``, overwriting columns with the same name."""
    columns = {
        name.lower(): col("document")[name].alias(name)
        for name in wrapped_docs.schema["document"].dataType.names
    }
    columns.update({name: value.alias(name) for name, value in result_columns.items()})
    return wrapped_docs.select(*columns.values())


def join_document_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Wrap the documents and join them to ``attributes``, which must have at most one row per document key."""
    return lookup(wrap_documents(docs), attributes, DOC_KEY)


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the checkpoint directory and clean up its shuffle files, unless the session disables cleanup."""
    conf = df.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_CONF, None) is not None:
        return stage(df, label)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df, label)
    finally:
        conf.unset(SHUFFLE_CLEANUP_CONF)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable]:
    """Release the tables materialized inside the block on exit.

    Yields a function that runs a callable in the outer context, so any tables it materializes outlive the block.
    """
    outer_context = copy_context()
    with releasing_scratch(spark):
        yield outer_context.run


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the DataFrame returned by ``build``, then release the intermediate tables it created."""
    with interim_tables(spark) as run_in_outer_context:
        return run_in_outer_context(materialize, build(), label)
