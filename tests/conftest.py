"""Shared fixtures for the Spark session and the register test datasets."""

from __future__ import annotations

import os

import pytest

from auditlake.session import start_session
from tests.registers import generate_dirty_register, worked_example, write_register

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Each streaming query runs in its own session; disabling isolation lets them reuse generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to a sample register with about 12,000 findings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_register(tmp_path_factory.mktemp("awkward"), generate_dirty_register())


@pytest.fixture(scope="session")
def worked_folder(tmp_path_factory):
    return write_register(tmp_path_factory.mktemp("worked"), worked_example())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_register(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
