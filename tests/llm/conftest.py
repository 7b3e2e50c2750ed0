import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbwatch.llm.frames import BROADCAST_LIMIT_SETTING


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of the public vocabularies.", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(autouse=True)
def no_broadcasts_when_cramped(cramped_spark: SparkSession) -> Iterator[None]:
    cramped_spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    yield
    cramped_spark.conf.unset(BROADCAST_LIMIT_SETTING)
