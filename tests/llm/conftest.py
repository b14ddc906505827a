import pytest

from kerbline.llm.byte_bpe import ByteBpe, load_default_codec


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    """Return the path to a sample dataset with 1,000 documents, 250 pages and 500 embeddings."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def codec() -> ByteBpe:
    return load_default_codec()
