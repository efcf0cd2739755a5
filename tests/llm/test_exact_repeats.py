import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from katauti.llm import exact_repeats
from katauti.llm.exact_repeats import remove_exact_repeats
from katauti.llm.induced_sort import sort_suffixes
from katauti.llm.spill import MemoryBudget
from tests.llm.corpus import (
    TextGenerator,
    make_df,
    collect_in_order,
    make_edge_case_rows,
    order_of,
)

SPILL_TO_DISK_MEMORY = MemoryBudget(array_bytes=64, block=16)


def brute_force_removed_bytes(rows, window_size):
    """Yield each row's bytes and a boolean mask of the bytes to remove."""
    texts = [(order_of(doc_id), (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(texts):
        for start in range(len(data) - window_size + 1):
            first_doc_ids.setdefault(data[start : start + window_size], doc_id)
    for doc_id, data in texts:
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if first_doc_ids[data[start : start + window_size]] < doc_id:
                removed[start : start + window_size] = True
        yield np.frombuffer(data, np.uint8), removed


def assert_matches_brute_force(spark, rows, window_size, **options):
    result = collect_in_order(
        remove_exact_repeats(make_df(spark, rows), window_size, **options)
    )
    for row, (data, removed) in zip(
        result, brute_force_removed_bytes(rows, window_size), strict=True
    ):
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        assert [
            boundary for span in row.removed_spans for boundary in span
        ] == boundaries
        assert (row.n_bytes, row.n_removed, row.kept_bytes) == (
            len(data),
            removed.sum(),
            data[~removed].tobytes(),
        )
    return result


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=80),
    st.integers(1, 3),
    st.sampled_from([1, 6, 300]),
    st.sampled_from([MemoryBudget(), SPILL_TO_DISK_MEMORY]),
)
def test_suffix_and_lcp_arrays_match_brute_force(symbols, repeats, max_lcp, memory):
    text = [*symbols * repeats, 0]
    suffix_array, lcp = sort_suffixes(np.array(text, np.uint16), 6, max_lcp, memory)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        next(n for n in range(len(text)) if text[a + n] != text[b + n])
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert lcp.tolist() == [0, *(min(length, max_lcp) for length in expected_lcp), 0]


def test_spilled_suffix_sort_matches_in_memory_sort():
    text = np.append(
        np.frombuffer((TextGenerator(1).text(4000) * 2).encode(), np.uint8).astype(
            np.uint16
        ),
        np.uint16(0),
    )
    spilled = sort_suffixes(text, 256, 50, MemoryBudget(4096, 512))
    in_memory = sort_suffixes(text, 256, 50, MemoryBudget())
    assert all(map(np.array_equal, spilled, in_memory))


def test_removal_matches_brute_force(spark):
    gen = TextGenerator(2)
    passages = [gen.text(gen.randint(4, 40)) for _ in range(8)]
    texts = [
        " ".join([gen.text(9), *gen.sample(passages, 2), gen.text(5)])
        for _ in range(40)
    ]
    texts += [
        gen.edited(texts[0], 2),
        texts[1],
        "ab " * 900,
        "ab " * 40,
        "a" * 2500,
        "a" * 50,
        "a" * 49,
    ]
    rows = list(zip(gen.sample(range(100), len(texts)), texts)) + make_edge_case_rows(
        gen
    )
    rows += [(9999, gen.edited(max((text or "" for _, text in rows), key=len), 30))]
    result = assert_matches_brute_force(spark, rows, 50)
    assert [row.text for row in result if row.n_bytes == 0] == [None, "", None]


def test_skewed_anchors_and_spilled_shards_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_repeats, "CELL_BYTES_BY_COPIES", {2: 64, 6: 4})
    gen = TextGenerator(3)
    common = gen.text(12)
    rare = [gen.text(8) for _ in range(12)]
    rows = [
        (i, f"{gen.text(2)} {common} {gen.text(3)} {gen.choice(rare)}")
        for i in range(40)
    ]
    assert_matches_brute_force(spark, rows, 20, memory=MemoryBudget(1024, 256))


def test_matches_do_not_cross_documents_and_may_split_a_character(spark):
    rows = [(1, "abc"), (2, "def"), (3, "abcdef"), (4, "xyzé"), (5, "xyzè")]
    assert [row.text for row in assert_matches_brute_force(spark, rows, 4)][2:] == [
        "abcdef",
        "xyzé",
        "�",
    ]


def test_rejects_non_positive_length(spark):
    with pytest.raises(ValueError):
        remove_exact_repeats(make_df(spark, []), 0)
