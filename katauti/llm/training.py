"""Build a bounded sample of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from katauti.llm.documents import materialize

MAX_TRAINING_ROWS = 20_000

# Training makes many passes over a few megabytes of features, so more partitions would only add overhead.
TRAINING_PARTITIONS = 2


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled ids by hash and return their distinct texts with a binary ``label``.

    Null ids and labels are ignored. Conflicting labels for the same id or text resolve to 1.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    deduplicated = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    return materialize(
        deduplicated.groupBy("text").agg(F.max("label").alias("label")),
        "training-sample",
    )
