import os

import pytest
from tokenizers import Tokenizer

from wattline.llm.bpe_model import DEFAULT_TOKENIZER, BpeModel, load_bpe


@pytest.fixture(params=["small", "large"])
def either_plan(request, session_option) -> None:
    """Run a test with the default plan and a large-data plan (multiple tasks, sort-merge joins)."""
    if request.param == "large":
        session_option("spark.sql.autoBroadcastJoinThreshold", -1)
        session_option("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="session")
def bpe_model() -> BpeModel:
    return load_bpe()


@pytest.fixture
def bpe_library() -> Tokenizer:
    """Load the same tokenizer with the `tokenizers` library, as a reference implementation."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
