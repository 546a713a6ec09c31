"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillroll.llm.arrays import sizes_to_offsets, build_list_array, ranges, split_words

# The odd multiplier used in Fibonacci hashing: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_hashes(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each non-null text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all its words, and a text without words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_counts = np.diff(offsets)
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    starts = sizes_to_offsets(padded_counts)[:-1]
    shingle_counts = np.maximum(padded_counts - width + 1, 0)
    word_hashes = np.zeros(padded_counts.sum() + width, np.uint64)
    word_hashes[ranges(starts, word_counts)] = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64
    )[words.indices.to_numpy()]

    window_hashes = np.zeros(padded_counts.sum(), np.uint64)
    for shift in range(width):
        window_hashes += word_hashes[shift : shift + len(window_hashes)]
        window_hashes *= HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    shingles = window_hashes[ranges(starts, shingle_counts)].view(np.int64)
    bounds = sizes_to_offsets(shingle_counts)

    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[bounds[:-1][shingle_counts > 0]] = True
    return build_list_array(shingles[is_first], sizes_to_offsets(is_first)[bounds])
