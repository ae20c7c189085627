"""Shared fixtures for the Spark session and the test data folders."""

import os
from pathlib import Path

import pytest

from candlemill.session import build_session
from tests.markets import write_edge_case_market


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so the tests use one that is far from UTC and observes DST.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the folder of shared sample tables, which cover a few dozen symbols."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small market dataset with every kind of data quality issue and return its folder."""
    return write_edge_case_market(tmp_path_factory.mktemp("odd-market"))


@pytest.fixture
def own_shared_folder(tmp_path, monkeypatch):
    """Patch in an empty shared folder for one test, since a running session cannot change that setting."""
    folder = tmp_path / "shared"
    monkeypatch.setattr("candlemill.workspace.shared_folder", lambda spark: str(folder))
    return folder


@pytest.fixture
def setting(spark):
    """Override session settings for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
