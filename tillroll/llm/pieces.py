"""SentencePiece BPE encoding and decoding, vectorized over flat arrays.

The distinct words in a batch of texts are stored in one symbol array. Each round finds the best-ranked
pair in every word, merges its leftmost occurrence in all words at once, and compacts the array.
A word drops out once it has no mergeable pairs. No shuffle is required.
"""

from __future__ import annotations

import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat_ws, sha2, size
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tillroll.llm.arrays import (
    build_binary_array,
    apply_in_chunks,
    sizes_to_offsets,
    sizes_to_row_indices,
    build_list_array,
    get_binary_buffers,
    find_run_starts,
    expand_dictionary_entries,
    flatten_list_array,
)
from tillroll.llm.columns import text_or_empty, with_struct_fields
from tillroll.llm.inputs import read_corpus_table, resolve_tokenizer_path

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
SPACE = ord(" ")
NO_RANK = np.iinfo(np.int32).max
# Batch merging takes up to one round per symbol, so longer words use a heap with the same merge order.
MAX_BATCH_MERGE_LENGTH = 512


class PieceModel:
    """BPE model lookup tables. A symbol is a piece ID, or `size` plus an out-of-vocabulary code point."""

    def __init__(
        self,
        surfaces: list[bytes],
        scores: dict[int, float],
        byte_ids: list[int],
        begin_id: int,
        end_id: int,
        leading_space: bool,
    ):
        self.size = len(surfaces)
        self.begin_id = begin_id
        self.end_id = end_id
        self.leading_space = leading_space
        self.byte_ids = np.array(byte_ids, np.int32)
        self.is_byte = np.isin(np.arange(self.size + 1), byte_ids)
        self.is_text = np.isin(np.arange(self.size + 1), list(scores))
        # One extra ID past the end of the vocabulary represents an invalid UTF-8 byte.
        self.surfaces = pa.array([*surfaces, "�".encode()], pa.large_binary())

        vocab = {surfaces[piece_id].decode(): piece_id for piece_id in scores}
        code_point_to_id = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        self.letter_ids = (
            np.arange(max(code_point_to_id) + 1, dtype=np.int32) + self.size
        )
        self.letter_ids[list(code_point_to_id)] = list(code_point_to_id.values())

        merges = {
            vocab[text[:split]] << 32 | vocab[text[split:]]: piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        score_to_rank = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        # Looking up a missing pair returns -1, which selects the trailing sentinel in `merged` and `ranks`.
        self.pairs = pd.Index(list(merges), dtype="int64")
        self.merged = np.array([*merges.values(), -1], np.int32)
        self.ranks = np.array(
            [
                *(score_to_rank[scores[piece_id]] for piece_id in merges.values()),
                NO_RANK,
            ],
            np.int32,
        )

    def encode(
        self,
        texts: pa.Array,
        begin: bool = False,
        end: bool = False,
        continued: bool = False,
    ) -> pa.ListArray:
        """Encode non-null texts as token IDs. Set `continued` to omit the leading space when a text follows another."""
        data, offsets = get_binary_buffers(
            pc.replace_substring(texts, SPACE_MARKER, " ")
        )
        if self.leading_space and not continued:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], SPACE)
            offsets = offsets + sizes_to_offsets(is_nonempty)

        is_space = data == SPACE
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_array(data, word_offsets).dictionary_encode()

        ids, sizes = flatten_list_array(
            expand_dictionary_entries(
                self._encode_words(words.dictionary),
                words,
                np.searchsorted(word_offsets, offsets),
            )
        )
        if end:
            ids = np.insert(ids, sizes_to_offsets(sizes)[1:], self.end_id)
            sizes = sizes + 1
        if begin:
            ids = np.insert(ids, sizes_to_offsets(sizes)[:-1], self.begin_id)
            sizes = sizes + 1
        return build_list_array(ids, sizes_to_offsets(sizes))

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode lists of token IDs. Control tokens produce no text; invalid bytes and IDs become U+FFFD."""
        ids, sizes = flatten_list_array(id_lists)
        offsets = sizes_to_offsets(sizes)
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.size).astype(np.int32)
        ids[self._stray_bytes(ids, offsets)] = self.size
        data, piece_offsets = get_binary_buffers(self.surfaces.take(ids))
        offsets = piece_offsets[offsets]
        if self.leading_space:
            text_starts = offsets[:-1][np.diff(offsets) > 0]
            first_ids = ids[np.searchsorted(piece_offsets, text_starts, "right") - 1]
            prefix_positions = text_starts[
                (data[text_starts] == SPACE) & self.is_text[first_ids]
            ]
            data = np.delete(data, prefix_positions)
            offsets = offsets - np.searchsorted(prefix_positions, offsets)
        return build_binary_array(data, offsets).cast(pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, _ = get_binary_buffers(words)
        sizes = pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        symbols = np.where(
            code_points < len(self.letter_ids),
            self.letter_ids.take(code_points, mode="clip"),
            code_points + self.size,
        )

        offsets = sizes_to_offsets(sizes)
        is_long = sizes > MAX_BATCH_MERGE_LENGTH
        self._merge_in_rounds(
            symbols, np.flatnonzero(np.repeat(~is_long, sizes)), sizes[~is_long]
        )
        for word_idx in np.flatnonzero(is_long):
            self._merge_from_heap(symbols[offsets[word_idx] : offsets[word_idx + 1]])
        keep_mask = symbols >= 0
        return self._with_byte_fallback(
            symbols[keep_mask], sizes_to_offsets(keep_mask)[offsets]
        )

    def _pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_in_rounds(
        self, symbols: np.ndarray, positions: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge the words at `positions` in place. Each merge overwrites the left symbol and sets the right to -1."""
        pairs = self._pair_numbers(symbols[positions], symbols[np.roll(positions, -1)])
        pairs[np.cumsum(sizes) - 1] = -1
        while len(sizes):
            offsets = sizes_to_offsets(sizes)
            word_idx = sizes_to_row_indices(sizes)
            ranks = self.ranks[pairs]
            best_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = best_ranks != NO_RANK
            is_active = can_merge[word_idx]
            merge_idx = np.flatnonzero(is_active & (ranks == best_ranks[word_idx]))
            merge_idx = merge_idx[find_run_starts(word_idx[merge_idx])]

            symbols[positions[merge_idx]], symbols[positions[merge_idx + 1]] = (
                self.merged[pairs[merge_idx]],
                -1,
            )
            pairs[merge_idx] = -1
            inner_idx = merge_idx[merge_idx > offsets[:-1][can_merge]]
            pairs[inner_idx - 1] = self._pair_numbers(
                symbols[positions[inner_idx - 1]], symbols[positions[inner_idx]]
            )
            inner_idx = merge_idx[merge_idx + 2 < offsets[1:][can_merge]]
            pairs[inner_idx] = self._pair_numbers(
                symbols[positions[inner_idx]], symbols[positions[inner_idx + 2]]
            )

            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            pairs = pairs[is_active]
            sizes = sizes[can_merge] - 1

    def _merge_from_heap(self, word: np.ndarray) -> None:
        """Merge one long word in place in O(n log n), with the same result as `_merge_in_rounds`."""
        symbols = [*word.tolist(), -1]
        num_symbols = len(word)
        next_pos = list(range(1, num_symbols + 2))
        prev_pos = list(range(-1, num_symbols))
        ranks = self.ranks[self._pair_numbers(word[:-1], word[1:])].astype(np.int64)
        heap = sorted(
            (ranks << 32 | np.arange(num_symbols - 1))[ranks != NO_RANK].tolist()
        )

        def lookup_pair(pos: int) -> int:
            key = symbols[pos] << 32 | symbols[next_pos[pos]]
            return self.pairs.get_loc(key) if key in self.pairs else -1

        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if self.ranks[pair := lookup_pair(left)] != rank:
                continue
            right = next_pos[left]
            symbols[left], symbols[right] = int(self.merged[pair]), -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if pos >= 0 and (pair := lookup_pair(pos)) >= 0:
                    heapq.heappush(heap, int(self.ranks[pair]) << 32 | pos)
        word[:] = symbols[:-1]

    def _with_byte_fallback(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Replace each out-of-vocabulary code point with the token IDs of its UTF-8 bytes."""
        code_points = symbols - self.size
        widths = (
            1
            + (code_points >= 0x80)
            + (code_points >= 0x800)
            + (code_points >= 0x10000)
        )
        fallback_bytes = (
            code_points[code_points >= 0]
            .astype("<i4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids = np.repeat(symbols, widths)
        ids[ids >= self.size] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return build_list_array(ids, sizes_to_offsets(widths)[offsets])

    def _stray_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positions of byte tokens that do not form valid UTF-8 with adjacent byte tokens."""
        positions = np.flatnonzero(self.is_byte[ids])
        run_starts = find_run_starts(
            positions
            - np.arange(len(positions))
            + np.searchsorted(offsets, positions, "right")
        )
        data = np.insert(
            get_binary_buffers(self.surfaces.take(ids[positions]))[0], run_starts, SPACE
        )
        # Together, these error handlers replace each invalid byte with one "?" and leave valid bytes unchanged.
        sanitized = (
            data.tobytes().decode(errors="surrogateescape").encode(errors="replace")
        )
        return np.insert(positions, run_starts, -1)[
            np.frombuffer(sanitized, np.uint8) != data
        ]


def load_model(path: str) -> PieceModel:
    """Load a SentencePiece model. Raise ValueError if this encoder cannot reproduce its tokenization exactly."""
    model = ModelProto.FromString(Path(path).read_bytes())
    piece_types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    unsupported = {
        "is not a BPE model": trainer.model_type != TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites its input": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "does not mark spaces": not normalizer.escape_whitespaces,
        "has reserved pieces": any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        ),
        "has pieces across words": any(
            SPACE_MARKER in entry.piece.lstrip(SPACE_MARKER) for entry in model.pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} {' and '.join(reasons)}")

    def get_surface(entry) -> bytes:
        if entry.type == piece_types.BYTE:
            return bytes([int(entry.piece[1:-1], 16)])
        special_surfaces = {
            piece_types.CONTROL: "",
            piece_types.UNKNOWN: trainer.unk_surface,
        }
        return special_surfaces.get(
            entry.type, entry.piece.replace(SPACE_MARKER, " ")
        ).encode()

    vocab = {entry.piece: piece_id for piece_id, entry in enumerate(model.pieces)}
    return PieceModel(
        surfaces=[get_surface(entry) for entry in model.pieces],
        scores={
            piece_id: entry.score
            for piece_id, entry in enumerate(model.pieces)
            if entry.type == piece_types.NORMAL
        },
        byte_ids=[vocab[f"<0x{value:02X}>"] for value in range(256)],
        begin_id=trainer.bos_id,
        end_id=trainer.eos_id,
        leading_space=normalizer.add_dummy_prefix,
    )


def encode(
    docs_df: DataFrame,
    model: PieceModel,
    text: str = "text",
    begin: bool = False,
    end: bool = True,
) -> DataFrame:
    """Add or replace `ids` with the token IDs of the full text, optionally including BOS and EOS.

    Returns one row per input row, regardless of the other columns. Null text is treated as empty and
    yields only the requested BOS/EOS IDs. Ties between equally ranked pairs go to the leftmost pair.
    """

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(lambda chunk: model.encode(chunk, begin, end), texts)

    return docs_df.withColumn("ids", encode_udf(text_or_empty(text)))


def decode(df: DataFrame, model: PieceModel, ids_column: str = "ids") -> DataFrame:
    """Add or replace `decoded` with the decoded text. Null lists become empty; null or invalid IDs become U+FFFD."""

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return apply_in_chunks(model.decode, id_lists)

    return df.withColumn("decoded", decode_udf(ids_column))


def round_trip(docs_df: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Compute `decode(encode(docs_df))` in a single UDF pass, to audit how a vocabulary tokenizes a corpus."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts, end=True)
        return pa.StructArray.from_arrays([ids, model.decode(ids)], ["ids", "decoded"])

    @arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(encode_and_decode, texts)

    return with_struct_fields(
        docs_df, round_trip_udf(text_or_empty(text)), ["ids", "decoded"]
    )


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the IDs and decoded text."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    return round_trip(docs_df, load_model(resolve_tokenizer_path(MODEL_FILE))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
