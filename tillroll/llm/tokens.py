"""Tokenize texts with `tokenizers` and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    chunk_bounds,
    build_binary_array,
    sizes_to_offsets,
    sizes_to_row_indices,
    build_list_array,
    ranges,
    get_binary_buffers,
    expand_dictionary_entries,
    split_words,
    flatten_list_array,
)
from tillroll.llm.columns import text_or_empty

ID_TYPE = np.dtype("<u4")
CHUNK_SCHEMA = "piece int, start long, length long, ids binary"
# Maximum entries and word length (in characters) for each worker's token id cache, which takes about 130 MB.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 690_000, 32
WORDS_PER_CALL = 200
# A mix of word and whitespace types, used to detect whether a tokenizer ignores whitespace.
PROBE_TEXT = " It's  12.5%,\tÜber-all!\n\n(x_y)\r\ńa\x0b漢字\x0c'S . . end "
PUNCTUATION = b".,;:!?"


class CachingWordTokenizer:
    """A tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str, cache: dict[str, bytes]):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._remembered = cache
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(PROBE_TEXT) == [
            token for word in PROBE_TEXT.split() for token in self._ids(word)
        ]
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [
                PROBE_TEXT,
                *added_tokens,
                *(f"end{mark}{mark}next" for mark in PUNCTUATION.decode()),
            ]
        )
        self._simplifies = self._ids(probe) == self._ids(
            _separate_punctuation(pa.array([probe]))[0].as_py()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids, without adding special tokens."""
        if not self._by_word:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.uint32())
            )
        words, offsets = split_words(
            _separate_punctuation(texts) if self._simplifies else texts
        )
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded_words = list(map(self._remembered.get, distinct_words))
        cache_misses = [i for i, ids in enumerate(encoded_words) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + WORDS_PER_CALL]
            for i, ids in zip(
                batch_indices,
                self._encode_words([distinct_words[i] for i in batch_indices]),
            ):
                encoded_words[i] = ids
                if (
                    len(self._remembered) < REMEMBERED_WORDS
                    and len(distinct_words[i]) <= LONGEST_REMEMBERED
                ):
                    self._remembered[distinct_words[i]] = ids
        data, bounds = get_binary_buffers(pa.array(encoded_words, pa.large_binary()))
        return expand_dictionary_entries(
            build_list_array(data.view(ID_TYPE), bounds // ID_TYPE.itemsize),
            words,
            offsets,
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode the words in one call and split the ids by token offset, which is much faster than one call per word."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = sizes_to_offsets([len(word) + 1 for word in words])
        byte_offsets = (
            np.searchsorted([start for start, _ in encoding.offsets], word_starts)
            * ID_TYPE.itemsize
        ).tolist()
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        return [ids[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter a-z and following PUNCTUATION, so "word," reuses the cache entry for "word"."""
    data, bounds = get_binary_buffers(texts)
    positions = (
        np.flatnonzero(np.logical_or.reduce([data[1:] == mark for mark in PUNCTUATION]))
        + 1
    )
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    return build_binary_array(
        np.insert(data, positions, ord(" ")),
        bounds + np.searchsorted(positions, bounds),
    ).view(pa.large_string())


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `eos_token_id`, and split the result into chunks of at most `max_tokens`.

    Returns one row per chunk: the id, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). Other columns are dropped. A null or empty text yields one
    chunk containing only the EOS token. Rows are chunked independently, even with null or duplicate ids.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    texts = docs.select(id_column, text_or_empty(text))
    # Workers reuse broadcast values, so the word cache persists across tasks.
    tokenizer_state = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_path).read_text("utf-8"), {})
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = CachingWordTokenizer(*tokenizer_state.value)
        for batch in batches:
            pa.default_memory_pool().release_unused()
            for start, end in chunk_bounds(batch[1]):
                ids, sizes = flatten_list_array(tokenizer.encode(batch[1][start:end]))
                ids = np.insert(ids, sizes_to_offsets(sizes)[1:], eos_token_id).astype(
                    ID_TYPE
                )
                sizes = sizes + 1
                chunk_counts = -(-sizes // max_tokens)
                row_indices = sizes_to_row_indices(chunk_counts)
                chunk_indices = ranges(np.zeros_like(chunk_counts), chunk_counts)
                lengths = np.minimum(
                    sizes[row_indices] - chunk_indices * max_tokens, max_tokens
                )
                yield pa.record_batch(
                    {
                        id_column: batch[0].take(row_indices + start),
                        "piece": chunk_indices.astype(np.int32),
                        "start": chunk_indices * max_tokens,
                        "length": lengths,
                        "ids": build_binary_array(
                            ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize
                        ).cast(pa.binary()),
                    }
                )

    return texts.toDF("id", "text").mapInArrow(
        tokenize_partition,
        StructType([texts.schema[0], *StructType.fromDDL(CHUNK_SCHEMA)]),
    )
