"""Shared Spark session and dataset fixtures."""

import pytest

from shelfcast.session import start_session
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import add_rows, make_dataset, read_sample_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The test data is too small to benefit from the optimising JIT compiler (C2).
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(tmp_path_factory):
    """The smallest sample dataset, with edge-case rows appended."""
    data_dir = make_dataset(
        tmp_path_factory.mktemp("sample"),
        **{name: read_sample_table(name) for name in SCHEMAS}
    )
    for name, rows in EDGE_CASE_ROWS.items():
        add_rows(data_dir, name, rows)
    return data_dir


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A dataset whose input tables are all empty."""
    return make_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "out"))
