"""Remove byte spans from texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from katauti.llm.arrays import lengths_to_offsets, concat_ranges
from katauti.llm.texts import TextBuffer, text_udf


def cut_texts(column: pa.Array, spans: pa.ListArray) -> dict:
    """Compute the fields of :func:`remove_spans` on Arrow arrays, for code that already runs inside a task."""
    texts = TextBuffer(column)
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))

    # Leave a one-position gap after each text so that spans from adjacent texts are never merged.
    shift = texts.offsets[text_indices] + text_indices
    order = np.argsort(starts + shift)
    starts = starts[order] + shift
    max_ends = np.maximum.accumulate(ends[order] + shift)
    is_new_span = starts > np.concatenate(([-1], max_ends))[:-1]
    starts = (starts - shift)[is_new_span]
    ends = (max_ends - shift)[np.roll(is_new_span, -1)]
    text_indices = text_indices[is_new_span]

    n_removed = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    remaining_bytes = np.delete(
        texts.values(),
        concat_ranges(starts + texts.offsets[text_indices], ends - starts),
    )
    buffers = [
        None,
        pa.py_buffer(texts.offsets - lengths_to_offsets(n_removed)),
        pa.py_buffer(remaining_bytes),
    ]
    merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "n_removed": n_removed,
        "spans": pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
            merged_spans,
        ),
        "rest": pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        ),
    }


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the bytes in each ``[start, end)`` span. Spans may overlap, be unsorted, or be null.

    Returns a struct of ``n_removed``, the merged and sorted ``spans``, and the remaining bytes as ``rest``.
    """
    return text_udf(
        cut_texts,
        "n_removed long, spans array<struct<start: long, end: long>>, rest binary",
    )(text, spans)
