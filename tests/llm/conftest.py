import pytest
from tokenizers import Tokenizer

from moodmill.llm.pieces import read_tokenizer


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer(None))
