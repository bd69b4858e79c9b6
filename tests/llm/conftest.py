import pytest
from hypothesis import HealthCheck, settings

from hazecast.llm.queries import TRAINING_TOKENIZER
from hazecast.llm.tokenization import load_tokenizer, tokenizer_path
from hazecast.session import session_settings
from tests.llm.corpus import MULTI_PARTITION_SETTINGS

settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture
def in_many_parts(spark):
    with session_settings(spark, MULTI_PARTITION_SETTINGS):
        yield


@pytest.fixture(scope="session")
def byte_tokenizer():
    return load_tokenizer(tokenizer_path(TRAINING_TOKENIZER))
