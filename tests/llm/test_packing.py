"""Test tokenization against the tokenizers library, and sequence packing against its capacity constraints."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.rows import create_df
from tillroll.llm.inputs import resolve_tokenizer_path
from tillroll.llm.packing import (
    TOKENIZER_FILE,
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    document_sequences,
    pack_pieces,
)
from tillroll.llm.tokens import CachingWordTokenizer, tokenize_and_chunk

FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x1c", "\xa0", "'s", "Σ", "İ", "́", "12", "<|endoftext|>", "word", "."]
)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def both_tokenizers(request):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return CachingWordTokenizer(reference_tokenizer.to_str(), {}), reference_tokenizer


def expected_pieces(docs, chunk_size: int) -> list[tuple]:
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    rows = []
    for doc_id, text in docs:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        chunks = np.split(ids, range(chunk_size, len(ids), chunk_size))
        rows += [
            (doc_id, index, index * chunk_size, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]
    return rows


def validate_and_count_sequences(capacity: SequenceCapacity, placements) -> int:
    """Assert that each sequence is contiguous and within all three capacity limits, and return the sequence count."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length)
    for lengths in lengths_by_sequence.values():
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(amount <= limit for amount, limit in zip(usage, capacity.limits))
    return len(lengths_by_sequence)


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), max_size=8))
def test_word_caching_does_not_change_token_ids(both_tokenizers, texts):
    caching_tokenizer, reference_tokenizer = both_tokenizers
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        caching_tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected
    )


def test_packing_uses_best_fit_not_first_fit():
    sequence_ids, offsets = pack_best_fit(
        np.array([1, 7, 5, 4]), SequenceCapacity(tokens=10)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 0, 5])


@pytest.mark.parametrize("fit", ["norm", "dot"])
def test_weights_determine_capacity_priority(fit):
    lengths = np.array([7, 5, 4, 1])
    assert (
        pack_best_fit(lengths, SequenceCapacity(tokens=10, weights=(1, 0, 0), fit=fit))[
            0
        ][-1]
        == 1
    )
    assert (
        pack_best_fit(lengths, SequenceCapacity(tokens=10, weights=(0, 0, 1), fit=fit))[
            0
        ][-1]
        == 0
    )


@pytest.mark.parametrize(
    ("capacity", "needed"),
    [
        (SequenceCapacity(100), 2),
        (SequenceCapacity(100, documents=4), 5),
        (SequenceCapacity(100, attention=250), 10),
    ],
)
def test_enforces_each_capacity_limit(capacity, needed):
    lengths = np.full(20, 10)
    assert (
        validate_and_count_sequences(
            capacity, zip(*pack_best_fit(lengths, capacity), lengths)
        )
        == needed
    )


def test_rejects_chunk_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="from 0 to 9 tokens"):
        pack_best_fit(np.array([10]), SequenceCapacity(100, attention=99))


def test_chunking_pooled_packing_and_assembly_preserve_edge_case_documents(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS), "ids", "piece")
    capacity = SequenceCapacity(tokens=256)
    chunks_df = with_conflicting_columns(
        tokenize_and_chunk(docs_df, resolve_tokenizer_path(TOKENIZER_FILE), 256, 0),
        "row",
        "pool",
        "offset",
    )
    packed_df = pack_pieces(chunks_df, capacity, pool_size=50)
    rows = packed_df.collect()
    assert_same_rows(
        [(*row[:4], bytes(row.ids)) for row in rows],
        expected_pieces(EDGE_CASE_DOCS, 256),
    )
    assert_columns_preserved(rows, "row", "pool")
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(
        capacity, [(row.sequence_id, row.offset, row.length) for row in rows]
    ) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        == row.ids
        for row in rows
    )


def test_empty_input_returns_no_rows_and_null_length_counts_as_zero(spark):
    assert (
        pack_pieces(
            tokenize_and_chunk(
                documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILE), 8, 0
            )
        ).collect()
        == []
    )
    assert_same_rows(
        pack_pieces(create_df(spark, "length int", [(None,), (2048,)])),
        [(2048, 0, 0), (None, 0, 2048)],
    )


def test_sample_corpus_packing_is_near_optimal(spark, sample_tables):
    docs = pq.read_table(sample_tables / "sf0.001" / "documents.parquet").to_pydict()
    rows = document_sequences(spark, str(sample_tables / "sf0.001")).collect()
    expected = expected_pieces(zip(docs["doc_id"], docs["text"]), 2048)
    assert_same_rows(
        [row[:5] for row in rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    num_sequences = validate_and_count_sequences(
        SequenceCapacity(), [(row.sequence_id, row.offset, row.length) for row in rows]
    )
    assert num_sequences <= math.ceil(sum(row.length for row in rows) / 2048) + 1
