import pytest
from tokenizers import Tokenizer

from meterloom.llm.tokenizing import tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents


@pytest.fixture
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that computes reference token IDs by running the named tokenizer directly on a whole text."""
    tokenizer_cache = {}

    def encode(name: str, text: str | None) -> list[int]:
        if name not in tokenizer_cache:
            tokenizer_cache[name] = Tokenizer.from_file(tokenizer_path(name))
        return tokenizer_cache[name].encode(text or "", add_special_tokens=False).ids

    return encode
