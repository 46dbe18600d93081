"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from loanrisk.session import build_session
from tests.books import (
    make_edge_case_tables,
    make_empty_tables,
    make_learnable_tables,
    write_tables,
)

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset that produces about 2,500 wide table rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Dataset that produces about 23,000 wide table rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Dataset that produces about 250,000 wide table rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["supplied", "made up"])
def learnable_dir(request, tmp_path_factory, medium_dir) -> str:
    """Datasets with over 10,000 training rows and a label that is predictable from the features."""
    if request.param == "supplied":
        return medium_dir
    return write_tables(
        tmp_path_factory.mktemp("learnable"), make_learnable_tables(seed=5)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), make_empty_tables())


@pytest.fixture(scope="session")
def unlinked_dir(tmp_path_factory) -> str:
    """Dataset with no relations, so it has requests and trees but an empty wide table."""
    tables = make_edge_case_tables(seed=2) | {"relations": []}
    return write_tables(tmp_path_factory.mktemp("unlinked"), tables)


@pytest.fixture(scope="session")
def result_of(spark):
    """Memoize results by job and data directory, so tests sharing one fit its forests only once."""
    return cache(lambda job, data_dir: job(spark, data_dir))


@pytest.fixture
def session_settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(key: str, value: object) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
