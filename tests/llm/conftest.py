import pytest

from tests.support import sample_dir


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """A sample corpus of 1,000 documents with labels, pages and embeddings."""
    return str(sample_dir("sf0.01"))


@pytest.fixture
def no_broadcasts(spark):
    """A session with automatic broadcast joins and partition coalescing disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session
