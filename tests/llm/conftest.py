import pytest

from tillbook.llm.pii import train_detector
from tillbook.llm.pii_examples import build_examples_df
from tillbook.llm.settings import PACKING_TOKENIZER
from tillbook.llm.tokenizing import Encoding


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def encoding(spark) -> Encoding:
    return Encoding.load(spark, *PACKING_TOKENIZER)


@pytest.fixture(scope="session")
def detector(spark):
    return train_detector(build_examples_df(spark))
