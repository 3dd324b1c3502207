"""Fixtures for tokenizer files and sample documents."""

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings
from tokenizers import Tokenizer

from orderloom.llm.plans import END_ID, WORD_TOKENIZER, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS

# Keep Hypothesis examples deterministic across runs, regardless of machine load.
settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def tokenizer_path():
    return get_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a reference encoder that tokenizes a full text with ``tokenizers`` and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="session")
def sample_texts(small_dir):
    """Return the texts from the smallest dataset, followed by the edge-case texts."""
    return [
        *pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist(),
        *EDGE_CASE_TEXTS,
    ]
