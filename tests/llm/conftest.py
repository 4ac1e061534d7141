import os
from base64 import b64decode
from pathlib import Path

import pytest
import tiktoken

from screenforge.llm.tokens.pre_tokens import SPLIT_PATTERN
from screenforge.llm.tokens.vocabulary import DEFAULT_RANKS_FILE, Vocabulary


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the path to the test corpus: 1,000 documents with labels, a benchmark and web pages."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def ranks_file(request) -> Path:
    return Path(
        os.environ["TOKENIZER_DIR"], getattr(request, "param", DEFAULT_RANKS_FILE)
    )


@pytest.fixture(scope="session")
def vocabulary(spark, ranks_file) -> Vocabulary:
    return Vocabulary.load(spark, ranks_file)


@pytest.fixture(scope="session")
def library_encode(ranks_file):
    """Return a reference tiktoken encoder built from the same ranks and split pattern."""
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks_file.read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
