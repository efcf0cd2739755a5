"""Skew-tolerant joins and lookups."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, max_by, struct

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    There is no broadcast hint, because lookup tables grow with the data; Spark still auto-broadcasts small ones.
    Otherwise adaptive query execution (AQE) splits skewed partitions, which it can do only when both sides come
    directly from a shuffle. Plain equality would reuse the partitioning of the aggregation that deduplicated
    ``table`` and disable skew handling; the null-safe comparison forces the join to add its own shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_group_value(
    rows: DataFrame, group_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the single non-key column of ``group_values``. With no keys, it is added as a scalar subquery."""
    return (
        lookup(rows, group_values, keys)
        if keys
        else rows.withColumn(*group_values.columns, group_values.scalar())
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other`` (null-safe left semi join)."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def lacking_key(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other`` (null-safe left anti join)."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def bloom_prefilter(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    passing: bool = True,
    besides: str | None = None,
) -> DataFrame:
    """Return the rows whose key may exist in ``other``, or the remaining rows if ``passing`` is false.

    Use this to prune wide rows before a selective join. ``rows`` is not shuffled, and only a Bloom filter of bounded
    size is broadcast. There are no false negatives, but the false positive rate climbs beyond roughly ten million
    keys. Rows that satisfy the SQL predicate ``besides`` pass the filter regardless of their key.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = f"({key_hash} & {BLOOM_FILTER_WORDS - 1})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    build_keys = other.select(
        *(col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys)
    )
    bloom_filter = build_keys.groupBy(expr(f"{word_index} AS _sieve_word")).agg(
        expr(f"bit_or({bit_mask}) AS _sieve_bits")
    )
    might_contain = expr(
        f"{word_index} = _sieve_word AND (_sieve_bits | {bit_mask}) = _sieve_bits"
    )
    if besides is None:
        return rows.join(
            broadcast(bloom_filter),
            might_contain,
            "left_semi" if passing else "left_anti",
        )
    passes_filter = expr(f"_sieve_word IS NOT NULL OR ({besides}) <=> true")
    return (
        rows.join(broadcast(bloom_filter), might_contain, "left")
        .where(passes_filter == passing)
        .drop(*bloom_filter.columns)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "seq"
) -> DataFrame:
    """Return the latest row per key. Unlike a window, partial aggregation reduces hot keys before the shuffle."""
    value_cols = [column for column in df.columns if column not in keys]
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*value_cols), order_col).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by can replace a full outer join of aggregates, with one shuffle and no skewed task.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
