"""Shared fixtures for the corpus tests."""

import pytest

from tillwatch.llm.frames import BUCKET_BYTES_SETTING
from tillwatch.llm.parcels import FAN_OUT_SETTING
from tillwatch.llm.queries import read_table


@pytest.fixture
def tiny_buckets(spark):
    """Reduce the bucket size so that a few hundred short texts are partitioned like a large corpus."""
    spark.conf.set(BUCKET_BYTES_SETTING, 4096)
    yield
    spark.conf.unset(BUCKET_BYTES_SETTING)
    spark.conf.unset(FAN_OUT_SETTING)


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return read_table(spark, data_dir, "documents")
