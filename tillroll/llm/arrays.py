"""Ragged data inside a task, held as one flat array plus the offsets at which its rows begin."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take tens of bytes per input byte, so a batch is worked off in chunks of about this size.
CHUNK_SIZE = 2 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where rows of these sizes begin, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of these starts and sizes, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """For each flat value, the number of its row."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a value differs from the one before."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The flat values and the row sizes of lists of numbers. A null list is empty."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes.to_numpy()


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """The lists that begin at these offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binary values, and the offsets of the values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of an array as binary values that begin at these offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_bounds(values: pa.Array) -> list[tuple[int, int]]:
    """The starts and ends of runs of whole rows that hold about CHUNK_SIZE bytes or list elements."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.fill_null(
        pc.list_value_length(values) if is_list else pc.binary_length(values), 0
    ).to_numpy()
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // CHUNK_SIZE).tolist() or [0]
    return list(zip(starts, [*starts[1:], len(values)]))


def apply_in_chunks(function: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply a row-wise function chunk by chunk, going by the sizes of the first column's values."""
    chunks = (
        [column[start:end] for column in columns]
        for start, end in chunk_bounds(columns[0])
    )
    result = pa.concat_arrays([function(*chunk) for chunk in chunks])
    # A worker outlives its task, and would hold on to the memory of its largest batch.
    pa.default_memory_pool().release_unused()
    return result


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space of non-null texts, and the offsets of the texts in them."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    offsets = sizes_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        parts.offsets.to_numpy()
    ]
    return words.dictionary_encode().filter(is_word), offsets


def expand_dictionary_entries(
    entries: pa.ListArray, words: pa.DictionaryArray, offsets: np.ndarray
) -> pa.ListArray:
    """Per text, the lists of its words joined, given one list for each entry of the words' dictionary."""
    per_word = entries.take(words.indices)
    return build_list_array(per_word.values, per_word.offsets.to_numpy()[offsets])
