"""Spark config for the LLM operator tests, which run many small jobs."""

import pytest

from tickfold.session import overridden


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with overridden(spark, "spark.sql.shuffle.partitions", 3):
        yield
