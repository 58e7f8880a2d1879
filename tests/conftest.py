import pytest

from plugcast.cluster import create_local_session
from tests.odd_dataset import build_edge_case_tables, union_with_sample, write_dataset
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=4)
    session.sparkContext.setLogLevel("OFF")
    # Use a zone with daylight saving time to expose expressions that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """A small edge-case dataset whose series cover every kind of data quality issue."""
    return write_dataset(build_edge_case_tables(spark), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def network_dir(spark, tmp_path_factory) -> str:
    """A realistic dataset of about 60 series over two years, plus the edge-case rows."""
    sample_path = sample_dir("sf0.01")
    return write_dataset(
        union_with_sample(build_edge_case_tables(spark), sample_path),
        tmp_path_factory.mktemp("network"),
    )
