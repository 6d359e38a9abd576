import pyarrow.parquet as pq
import pytest

from tests.support import session_settings, get_test_data_dir


@pytest.fixture(scope="session")
def small_corpus() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_texts(small_corpus) -> list[tuple]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_corpus}/documents.parquet").to_pylist()
    ]


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate a cluster: disable auto-broadcast and partition coalescing, and split groups across Arrow batches."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, settings):
        yield
