from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from enrollsync.session import build_session
from enrollsync.sources.schemas import LANDING_SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import LandingFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The tests run many tiny queries, for which the JVM's optimizing JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def landing(spark, tmp_path):
    """An empty landing folder."""
    return LandingFolder(tmp_path / "landing")


@pytest.fixture(scope="session")
def sample(spark, data_dir, tmp_path_factory):
    """A landing folder with the smallest sample tables plus all edge-case rows."""
    folder = LandingFolder(tmp_path_factory.mktemp("sample"))
    folder.add(
        **{
            name: pq.read_table(data_dir / "sf0.001" / f"{name}.parquet").to_pylist()
            for name in LANDING_SCHEMAS
        }
    )
    return folder.add(**EDGE_CASE_ROWS)
