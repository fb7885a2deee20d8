"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from shopwright.operators.sizing import GROUP_LIMIT_CONF
from shopwright.session import start_session
from shopwright.streaming.runner import STATE_PARTITIONS_SETTING
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a non-UTC zone, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            STATE_PARTITIONS_SETTING: "2",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table code paths by disabling broadcast joins and lowering the hot key threshold."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, GROUP_LIMIT_CONF: 30})


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop_with(tmp_path):
    """Return a factory that writes the given tables, leaves the rest empty, and returns the path."""
    return lambda **tables: write_tables(tmp_path / "source", **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
