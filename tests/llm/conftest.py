import os

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tapewatch.llm import linking
from tapewatch.llm.encoding import DEFAULT_TOKENIZER, Encoder


@pytest.fixture(scope="session")
def encoder(spark: SparkSession) -> Encoder:
    return Encoder.load(spark)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load a standalone tokenizer with the same vocabulary as `encoder`."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture
def tiny_parts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower `PART_ROWS` so that any block with more than a few rows is split."""
    monkeypatch.setattr(linking, "PART_ROWS", 12)
