"""Use fewer shuffle partitions, since these jobs have many stages and the tables are tiny."""

import pytest

from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield
