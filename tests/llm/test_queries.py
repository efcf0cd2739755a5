"""Tests for the predefined queries and the corpus pipeline on generated, empty and edge-case tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from katauti.llm import queries
from tests.llm.corpus import TextGenerator, make_edge_case_rows, split_words
from tests.llm.test_decontamination import brute_force_hits
from tests.llm.test_exact_repeats import brute_force_removed_bytes
from tests.llm.test_fuzzy_lines import brute_force_removed_lines as lines_by_brute_force
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_quality_rules import brute_force_counts, counts_of

QUERIES = [
    queries.suffix_array_dedup,
    queries.quality_rules,
    queries.toxicity,
    queries.source_mixing,
    queries.minhash_dedup,
    queries.quality_classifier,
    queries.line_dedup,
    queries.decontamination,
    queries.substring_dedup,
    queries.sharding,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "id variant document rest size kept score node row group pattern features copies cut n_words a.b".split()


def write_tables(folder, rows, benchmark_rows=(), labels=()):
    columns = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    tables = {
        "documents": (
            rows,
            {
                **columns,
                "n_chars": pa.int64(),
                **dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string()),
            },
        ),
        "benchmark": (benchmark_rows, {"item_id": pa.int64(), "text": pa.string()}),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
    }
    for name, (data, schema) in tables.items():
        records = [
            {
                **dict(zip(CONFLICTING_COLUMN_NAMES, CONFLICTING_COLUMN_NAMES)),
                **dict(zip(schema, row)),
            }
            for row in data
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)), folder / f"{name}.parquet"
        )
    return str(folder)


def run_all_queries(spark, folder):
    """Run all queries and the pipeline concurrently and return the collected rows, keyed by job function."""
    jobs = [*QUERIES, corpus_pipeline.run]
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                jobs[::-1],
                pool.map(lambda job: job(spark, folder).collect(), jobs[::-1]),
            )
        )


@pytest.fixture(scope="module")
def results(spark, medium):
    return {
        job: sorted(rows, key=lambda row: row.doc_id)
        for job, rows in run_all_queries(spark, medium).items()
    }


@pytest.fixture(scope="module")
def table(medium):
    def read_sorted_rows(name, *columns):
        return sorted(
            zip(
                *pq.read_table(f"{medium}/{name}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_sorted_rows


def test_suffix_array_dedup(results, table):
    expected = brute_force_removed_bytes(table("documents", "doc_id", "text"), 50)
    for row, (data, removed_mask) in zip(
        results[queries.suffix_array_dedup], expected, strict=True
    ):
        n_spans = np.diff(removed_mask, prepend=False, append=False).sum() // 2
        assert row[1:] == (
            len(data),
            removed_mask.sum(),
            n_spans,
            hashlib.sha256(data[~removed_mask]).hexdigest(),
        )


def test_quality_rules(results, table):
    rows = results[queries.quality_rules]
    assert list(map(counts_of, rows)) == [
        brute_force_counts(t) for _, t in table("documents", "doc_id", "text")
    ]
    matches = [
        rows[doc_id].kept == label
        for doc_id, label in table("labels", "doc_id", "quality")
        if rows[doc_id].n_words >= 20
    ]
    assert np.mean(matches) > 0.99


def test_classifiers_on_held_out_labels(results, table):
    toxicity = results[queries.toxicity]
    quality = results[queries.quality_classifier]
    assert [row.held_out for row in toxicity] == [
        zlib.crc32(b"%d" % row.doc_id) % 3 == 1 for row in toxicity
    ]
    held_out = [
        row
        for row in table("labels", "doc_id", "quality", "toxic")
        if toxicity[row[0]].held_out
    ]
    assert (
        np.mean([toxicity[doc_id].predicted == label for doc_id, _, label in held_out])
        > 0.92
    )
    assert (
        np.mean([quality[doc_id].kept == label for doc_id, label, _ in held_out]) > 0.98
    )


def test_source_mixing(results, table):
    rows = results[queries.source_mixing]
    sampled_words = Counter()
    assert [row.size for row in rows] == [
        len(split_words(text)) for _, text in table("documents", "doc_id", "text")
    ]
    for row in rows:
        sampled_words[row.source, row.target] += row.taken
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and row.target <= 2 * row.source_size
        )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    for (source, target), n_words in sampled_words.items():
        assert (
            abs(n_words - target)
            <= max(row.size for row in rows if row.source == source) / 2 + 1
        )


def test_minhash_dedup(results, table):
    expected = brute_force_groups(table("documents", "doc_id", "text"), 3, 85)
    assert [
        (row.n_shingles, row.component_id) for row in results[queries.minhash_dedup]
    ] == expected


def test_line_dedup(spark, small):
    rows = list(
        zip(
            *pq.read_table(f"{small}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    actual = {
        row.doc_id: row.removed_lines
        for row in queries.line_dedup(spark, small).collect()
    }
    assert [actual[doc_id] for doc_id, _ in rows] == lines_by_brute_force(rows)


def test_decontamination(results, table):
    texts = [text for _, text in table("documents", "doc_id", "text")]
    expected = brute_force_hits(texts, table("benchmark", "item_id", "text"))
    for row, (n_words, n_hits, item_ids) in zip(
        results[queries.decontamination], expected, strict=True
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert row[1:] == (n_words, n_hits, len(item_ids), digest, n_hits > 0)


def test_substring_dedup_finds_every_verbatim_passage(results, table):
    seen = set()
    for row, (_, text) in zip(
        results[queries.substring_dedup],
        table("documents", "doc_id", "text"),
        strict=True,
    ):
        words = split_words(text)
        ngram_hashes = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        repeated = {
            start + offset
            for start, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen
            for offset in range(50)
        }
        assert row.n_removed_words >= len(repeated)
        assert len(split_words(row.text)) == len(words) - row.n_removed_words
        seen.update(ngram_hashes)


def test_sharding(results, table):
    rows, loads = results[queries.sharding], Counter()
    for row, (_, text) in zip(rows, table("documents", "doc_id", "text"), strict=True):
        assert (row.size, row.text_crc32, row.law) == (
            len(text.encode()) + 8,
            zlib.crc32(text.encode()),
            "bytes",
        )
        loads[row.shard] += row.size
    assert sorted(loads) == list(range(24))
    assert sorted(loads.values())[-2] < 1.01 * min(loads.values())


def test_pipeline_filters_deduplicates_decontaminates_and_shards(results, table):
    rows = results[corpus_pipeline.run]
    output_docs = sorted({(row.doc_id, row.text) for row in rows})
    assert all(
        results[queries.quality_rules][row.doc_id].kept and row.n_chars == len(row.text)
        for row in rows
    )
    assert [
        component_id for _, component_id in brute_force_groups(output_docs, 5, 80)
    ] == [doc_id for doc_id, _ in output_docs]
    hits = brute_force_hits(
        [text for _, text in output_docs], table("benchmark", "item_id", "text")
    )
    assert not any(n_hits for _, n_hits, _ in hits)
    assert set(Counter((row.doc_id, row.shard) for row in rows).values()) == {1, 2}
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


def test_empty_tables_return_empty_results(spark, tmp_path):
    assert not any(run_all_queries(spark, write_tables(tmp_path, [])).values())


def test_handles_nulls_duplicates_and_conflicting_column_names(spark, tmp_path):
    generator = TextGenerator(1)
    benchmark_text = generator.sentences(3)
    texts = [
        *((i, generator.sentences(6)) for i in range(8)),
        (8, f"{generator.sentences(3)} {benchmark_text}"),
        *make_edge_case_rows(generator),
    ]
    rows = [
        (doc_id, text, None, "web" if doc_id and doc_id % 2 else None)
        for doc_id, text in texts
    ]
    labels = [(i, i % 2, i % 2) for i in range(6)] + [
        (None, 1, 1),
        (6, None, None),
        (9000, 0, 0),
    ]
    results = run_all_queries(
        spark, write_tables(tmp_path, rows, [(1, benchmark_text), (None, None)], labels)
    )
    pipeline_rows = results.pop(corpus_pipeline.run)
    assert all(
        Counter(row.doc_id for row in query_rows) == Counter(row[0] for row in rows)
        for query_rows in results.values()
    )
    assert all(
        row[name] == name for row in pipeline_rows for name in CONFLICTING_COLUMN_NAMES
    )
    assert pipeline_rows and {row.doc_id for row in pipeline_rows} <= {*range(8), 9005}
    assert max(Counter(row.text for row in pipeline_rows).values()) <= 2
