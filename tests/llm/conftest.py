import pytest

from stocktide.session import session_settings


@pytest.fixture
def many_small_tasks(spark):
    """Disable partition coalescing and shrink Arrow batches so that small inputs are split like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def shuffled_joins(spark):
    """Force multi-partition shuffle joins, as when neither side is small enough to broadcast."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
