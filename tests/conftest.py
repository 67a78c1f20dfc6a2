"""Shared pytest fixtures for the Spark session and input datasets."""

from __future__ import annotations

import os

import pytest

from fieldlake.operators.skew import HOT_KEY_ROWS_SETTING
from fieldlake.session import build_session
from tests.awkward import EdgeCaseDataGenerator
from tests.helpers import configured, write_inputs


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("fieldlake tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic sample dataset with 30 active tenants."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables():
    return EdgeCaseDataGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_tables, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def everything_hot(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    with configured(spark, {HOT_KEY_ROWS_SETTING: "3"}):
        yield
