"""Tokenize batches of texts within a task, dictionary-encoding words so each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linkloom.llm.arrays import ArrowColumn, RaggedArray, concat_ranges

# Approximate amount of text a task processes at a time. Memory usage is roughly 20x this size.
CHUNK_BYTES = 4 << 20

# An odd 64-bit multiplier with well-mixed bits, taken from the fractional part of the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(
    values: ArrowColumn, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[ArrowColumn]:
    """Yield consecutive slices of about `chunk_bytes` bytes, without splitting any value."""
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy() + 1)
    starts = np.flatnonzero(np.diff(ends // chunk_bytes, prepend=-1))
    for start, stop in pairwise([*starts, len(values)]):
        yield values[start:stop]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. `ids` has one row per text, with indices into the `vocabulary` of distinct words."""

    vocabulary: pa.Array
    ids: RaggedArray

    @classmethod
    def of(cls, texts: ArrowColumn) -> TokenizedTexts:
        """Lowercase A-Z and split on ASCII whitespace. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        words = pc.dictionary_encode(pc.list_flatten(word_lists))
        words = words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words
        lengths = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(words.dictionary, RaggedArray(words.indices.to_numpy(), lengths))

    def shingles(self, width: int) -> RaggedArray:
        """Return a 64-bit hash of every `width` consecutive words. A shorter, non-empty text yields one shingle."""
        lengths = self.ids.lengths
        offsets = self.ids.starts + width * np.arange(len(lengths))
        size = len(self.ids.values) + width * len(lengths)
        padded = np.zeros(size + width, np.uint64)
        padded[concat_ranges(offsets, lengths)] = hash_words(self.vocabulary)[
            self.ids.values
        ]
        hashes = np.zeros(size, np.uint64)
        for step in range(width):
            hashes += padded[step : step + size]
            hashes *= HASH_MULTIPLIER
        counts = np.maximum(lengths - width + 1, lengths > 0)
        return RaggedArray(hashes[concat_ranges(offsets, counts)], counts)


def as_bytes(words: pa.Array) -> np.ndarray:
    """Convert the words to Python bytes, which are not necessarily valid UTF-8."""
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words)), np.uint64, len(words)
    )
