import pytest

from shoplake.llm.byte_pairs import BytePairCodec
from shoplake.llm.queries import BYTE_VOCABULARY
from shoplake.llm.tables import get_tokenizer_path
from tests.support import sample_shop_dir


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return sample_shop_dir("sf0.01")


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file(get_tokenizer_path(BYTE_VOCABULARY))
