"""Shared tokenizer fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceProcessor

from tillroll.llm.inputs import resolve_tokenizer_path
from tillroll.llm.pieces import MODEL_FILE, load_model


@pytest.fixture(scope="session")
def piece_model():
    return load_model(resolve_tokenizer_path(MODEL_FILE))


@pytest.fixture(scope="session")
def piece_library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(MODEL_FILE))
