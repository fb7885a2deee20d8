"""Shared tokenizer model fixture, loaded from `TOKENIZER_DIR`."""

import pytest

from shopwright.llm.piece_model import PieceModel


@pytest.fixture(scope="session")
def piece_model(spark) -> PieceModel:
    return PieceModel.load(spark)
