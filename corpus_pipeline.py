"""Pipeline that turns raw documents into shards of training text.

Each stage takes a Spark session, the output of the previous stage, and the input table directory. Each result is
materialized as Parquet, so a stage never recomputes an earlier one. The first stage drops documents without text and
the second deduplicates rows; from the fourth stage on, duplicate rows are intentional upsampling by the training mix.
Extra columns pass through, except for an existing ``shard`` or ``slot``. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, length, lit, struct

from katauti.llm import queries
from katauti.llm.decontamination import OverlapConfig, remove_contaminated
from katauti.llm.documents import materialize
from katauti.llm.near_duplicates import SimilarityConfig, remove_near_duplicates
from katauti.llm.quality_rules import apply_quality_rules
from katauti.llm.sharding import assign_shards, write_shards
from katauti.session import build_session


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's input columns and pack all but ``text`` into ``rest`` so they cannot be overwritten."""
    return docs.select(
        "doc_id", "text", *required_cols, struct("*").dropFields("text").alias("rest")
    )


def _unpack_passthrough_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select(
        *(
            col("text") if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines and documents that fail the quality rules."""
    queries.use_small_batches(spark)
    cleaned = _unpack_passthrough_columns(
        apply_quality_rules(_pack_passthrough_columns(docs)).where("kept"), docs
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near-duplicates."""
    queries.use_small_batches(spark)
    return remove_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that share a 10-word n-gram with a benchmark item."""
    return remove_contaminated(
        docs,
        queries.read_table(spark, sf_dir, "benchmark"),
        OverlapConfig(window_words=10),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, emitting zero, one or two copies of each."""
    mixed = queries.build_training_mix(
        _pack_passthrough_columns(docs, "source")
    ).documents
    return _unpack_passthrough_columns(
        mixed.withColumn("copy", explode(array_repeat(lit(0), "copies"))), docs
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, assigning identical texts to the same shard."""
    return assign_shards(
        docs,
        queries.NUM_SHARDS,
        group=queries.text_or_empty(),
        size=queries.stored_size(),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", clean),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir)
    for stage_name, transform in STAGES:
        docs = materialize(transform(spark, docs, sf_dir), stage_name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shards of training text."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
