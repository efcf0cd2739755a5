"""Each operator with production settings, as a function of a SparkSession and a directory of Parquet tables."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from katauti.llm.decontamination import OverlapConfig, find_contamination
from katauti.llm.exact_repeats import remove_exact_repeats
from katauti.llm.fuzzy_lines import remove_fuzzy_lines
from katauti.llm.fuzzy_passages import remove_fuzzy_passages
from katauti.llm.mixing import MixResult, Source, mix_sources
from katauti.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from katauti.llm.quality_rules import apply_quality_rules
from katauti.llm.sharding import assign_shards
from katauti.llm.site_quality import score_quality, train_quality_classifier
from katauti.llm.toxicity import train_toxicity_model

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of the IDs excluded from training and used for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~held_out())


def _cycling_weights(sources: list[Source]) -> list[int]:
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def build_training_mix(docs: DataFrame) -> MixResult:
    """Build a training mix of 1.5 times the corpus size, using each document at most twice."""
    return mix_sources(
        docs, array("source"), _cycling_weights, total_share=1.5, max_passes=2
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def stored_size() -> Column:
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50+ byte spans duplicated from earlier documents; return removal counts and a digest of the remainder."""
    return remove_exact_repeats(read_table(spark, sf_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, line rule results, and number of characters removed by the rules."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(read_table(spark, sf_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "lost_chars"
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained without the holdout labels."""
    docs = read_table(spark, sf_dir).select("doc_id", "text")
    scored = train_toxicity_model(docs, _read_training_labels(spark, sf_dir)).score(
        docs
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mix = build_training_mix(
        read_table(spark, sf_dir).select("doc_id", "text", col("source").cast("string"))
    )
    targets = broadcast(mix.targets.withColumnRenamed("source", "name"))
    joined = mix.documents.join(targets, col("source").eqNullSafe(col("name")))
    return joined.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 3-word shingles and a similarity threshold of 0.85."""
    clustered = find_near_duplicates(
        read_table(spark, sf_dir), SimilarityConfig(shingle_words=3, threshold=0.85)
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return clustered.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, using ``source`` as the host and ``lang`` as the path."""
    docs = read_table(spark, sf_dir)
    classifier = train_quality_classifier(docs, _read_training_labels(spark, sf_dir))
    scored = score_quality(docs, classifier, host=col("source"), path=col("lang"))
    is_kept = (col("score") >= QUALITY_THRESHOLD).alias("kept")
    return scored.select(
        "doc_id", "score", is_kept, "text_score", "host_prior", "path_prior"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    cleaned = remove_fuzzy_lines(read_table(spark, sf_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed", "removed_lines", "text")


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item IDs."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    contamination = find_contamination(
        read_table(spark, sf_dir), benchmark, OverlapConfig(window_words=10)
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    item_cols = size("item_ids").cast("long").alias("n_items"), sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's passages of 50+ words duplicated from earlier documents, and its text without them."""
    cleaned = remove_fuzzy_passages(read_table(spark, sf_dir), min_words=50)
    passage_count = size("passages").cast("long").alias("n_passages")
    return cleaned.select(
        "doc_id", "n_words", "n_removed_words", passage_count, "passages", "text"
    )


def sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, co-locating identical texts."""
    docs = read_table(spark, sf_dir).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    sharded = assign_shards(docs, NUM_SHARDS, group=col("text_hash"), size=col("size"))
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )
