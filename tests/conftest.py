from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import odd_rows
from tests.helpers import StreamFeeder
from tidemill import Location, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tidemill-tests",
        # Retry a failed task once to mimic a cluster.
        master="local[*,2]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
            # Results must not depend on the session time zone, so test with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "job"))


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a factory that creates an empty `StreamFeeder` for a named recorded stream."""
    return lambda name="socket_lines": StreamFeeder(spark, tmp_path / "data", name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Data directory with one hour of recorded streams."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Data directory with a few minutes of edge-case streams, shuffled across several files."""
    return odd_rows.write_data(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Data directory with empty streams and populated `initial_*` tables."""
    tables = odd_rows.generate_tables()
    empty_streams = {name: [] for name in tables if not name.startswith("initial_")}
    return odd_rows.write_data(
        tmp_path_factory.mktemp("empty"), **{**tables, **empty_streams}
    )
