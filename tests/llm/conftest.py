import pytest


@pytest.fixture
def rows(spark):
    """Build a small table from tuples under a schema string."""
    return lambda data, schema: spark.createDataFrame(data, schema)
