"""Test the BPE merge implementation against the sentencepiece library."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.rows import create_df
from tillroll.llm import arrays, pieces
from tillroll.llm.inputs import resolve_tokenizer_path

FRAGMENTS = st.sampled_from(
    [" ", "  ", "▁", "a", "th", "in", "tion", "\n", "\r", "=", "-", "é", "漢", "🧿"]
)
TEXTS = st.lists(st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), max_size=8)
# Covers the unknown token, BOS and EOS, spaces, a word, and byte tokens that form valid and invalid UTF-8.
IDS = st.lists(
    st.sampled_from([0, 1, 2, 35, 66, 131, 132, 153, 172, 198, 229, 259, 264, 28705]),
    min_size=1,
)
DETERMINISTIC_SETTINGS = settings(database=None, deadline=None, derandomize=True)


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_encode_matches_sentencepiece(piece_model, piece_library, texts):
    expected = [
        piece_library.encode(text, add_bos=True, add_eos=True) for text in texts
    ]
    assert (
        piece_model.encode(
            pa.array(texts, pa.string()), begin=True, end=True
        ).to_pylist()
        == expected
    )


@DETERMINISTIC_SETTINGS
@given(st.lists(IDS, min_size=1, max_size=8))
def test_decode_matches_sentencepiece(piece_model, piece_library, id_lists):
    assert piece_model.decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == piece_library.decode(id_lists)


@pytest.mark.parametrize(
    "length", [pieces.MAX_BATCH_MERGE_LENGTH - 1, pieces.MAX_BATCH_MERGE_LENGTH, 5000]
)
def test_long_words_and_repeated_pairs_merge_left_to_right(
    piece_model, piece_library, length
):
    texts = [
        (pattern * length)[:length]
        for pattern in (" ", "a", "=", "ab", "".join(prose(1, 900).split()))
    ]
    assert piece_model.encode(pa.array(texts)).to_pylist() == piece_library.encode(
        texts
    )


def test_chunked_encoding_matches_sentencepiece(
    piece_model, piece_library, monkeypatch
):
    monkeypatch.setattr(arrays, "CHUNK_SIZE", 100)
    texts = [prose(seed, seed) for seed in range(30)]
    assert arrays.apply_in_chunks(
        piece_model.encode, pa.array(texts)
    ).to_pylist() == piece_library.encode(texts)


def test_edge_case_documents_round_trip(spark, piece_model, piece_library):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "ids", "decoded"
    )
    expected = [
        (
            doc_id,
            piece_library.encode(text or "", add_eos=True),
            (text or "").replace("▁", " "),
        )
        for doc_id, text in EDGE_CASE_DOCS
    ]
    for result_df in (
        pieces.round_trip(docs_df, piece_model),
        pieces.decode(pieces.encode(docs_df, piece_model), piece_model),
    ):
        rows = result_df.collect()
        assert_same_rows([(row.doc_id, row.ids, row.decoded) for row in rows], expected)
        assert_columns_preserved(rows)


def test_decode_handles_null_and_out_of_range_ids(spark, piece_model):
    ids_df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([264, None, -1, 32000],)]
    ).coalesce(1)
    assert [row.decoded for row in pieces.decode(ids_df, piece_model).collect()] == [
        "",
        "",
        "a" + "�" * 3,
    ]


def test_empty_input_returns_no_rows(spark, piece_model):
    assert pieces.round_trip(documents(spark, []), piece_model).collect() == []


def test_rejects_model_with_unsupported_normalization(tmp_path):
    model = ModelProto.FromString(
        Path(resolve_tokenizer_path(pieces.MODEL_FILE)).read_bytes()
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="rewrites its input"):
        pieces.load_model(str(tmp_path / "other.model"))


def test_sample_document_digests_match_sentencepiece(
    spark, sample_tables, piece_library
):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc in pq.read_table(
        sample_tables / "sf0.001" / "documents.parquet"
    ).to_pylist():
        ids = piece_library.encode(doc["text"], add_eos=True)
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(piece_library.decode(ids)),
            )
        )
    assert_same_rows(
        pieces.document_pieces(spark, str(sample_tables / "sf0.001")), expected
    )
