import os

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def ranks_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text) pairs."""
    def build(texts, lang="en", source="web"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in rows], DOCUMENT)
    return build


@pytest.fixture
def prose():
    """Made-up words in random order."""
    import random

    def write(seed, n, variety=3000):
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(variety)}" for _ in range(n))
    return write
