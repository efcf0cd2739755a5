"""Word- and line-level text statistics, shared by the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from katauti.llm.arrays import spans_to_mask, mix64, lengths_to_offsets
from katauti.llm.texts import TextBuffer, WordSpans, byte_class, hash_shingles

SYMBOLS = byte_class(b"#*$%&|<>")
CAPITALS = byte_class(range(ord("A"), ord("Z") + 1))
CONTINUATION_BYTES = byte_class(range(0x80, 0xC0))

REPEAT_WINDOW = 8


class Lines:
    """A chunk of texts split into lines and tokenized into words."""

    def __init__(self, column: pa.Array):
        line_lists = pc.split_pattern(column.fill_null(""), "\n")
        self.strings = line_lists.flatten()
        self.texts = TextBuffer(self.strings)
        self.words = WordSpans(self.texts)
        self.offsets = line_lists.offsets.to_numpy()
        self.owners = pc.list_parent_indices(line_lists).to_numpy()
        self.word_owners = self.owners[self.words.owners]
        self.word_hashes = self.words.hashes()
        word_bytes = np.diff(
            lengths_to_offsets(self.words.ends - self.words.starts)[self.words.offsets]
        )
        self.chars = word_bytes - self.texts.count(CONTINUATION_BYTES)

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(line_values)[self.offsets])

    def matching(self, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(self.strings, pattern).to_numpy(
            zero_copy_only=False
        )

    def repeats_earlier_line(self) -> np.ndarray:
        """Return a mask of the non-blank lines that duplicate an earlier line in the same text."""
        codes = pc.dictionary_encode(self.strings).indices.to_numpy()
        is_duplicate = self.words.counts > 0
        is_duplicate[
            np.unique(self.owners * len(codes) + codes, return_index=True)[1]
        ] = False
        return is_duplicate

    def stutters(self) -> np.ndarray:
        """Count the words in each line that are identical to the preceding word."""
        line_indices = self.words.owners
        hashes = self.word_hashes
        equals_previous = (hashes[1:] == hashes[:-1]) & (
            line_indices[1:] == line_indices[:-1]
        )
        return np.bincount(line_indices[1:][equals_previous], minlength=len(self.texts))

    def repeated_words(self) -> np.ndarray:
        """Count the words in each text that are covered by an 8-gram occurring more than once in that text."""
        shingle_starts, shingle_hashes = hash_shingles(
            self.word_hashes, self.word_owners, REPEAT_WINDOW
        )
        shingle_hashes = mix64(
            shingle_hashes + self.word_owners[shingle_starts].view(np.uint64)
        )
        order = np.argsort(shingle_hashes)
        duplicate_idx = np.flatnonzero(np.diff(shingle_hashes[order]) == 0)
        starts = shingle_starts[
            order[np.concatenate((duplicate_idx, duplicate_idx + 1))]
        ]
        is_covered = spans_to_mask(
            starts, starts + REPEAT_WINDOW, len(self.word_owners)
        )
        return np.bincount(
            self.word_owners[is_covered], minlength=len(self.offsets) - 1
        )
