"""Shared fixtures for the Spark session and source data directories."""

import os
from pathlib import Path

import pytest

from cartlens.session import create_session_builder
from tests.shop import Shop, generate_dirty_shop


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with DST. Results must not depend on the zone."""
    return (
        create_session_builder("cartlens tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .getOrCreate()
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(overrides: dict) -> None:
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample dataset, which has a few thousand orders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a dataset with many dirty records, ties and hot keys, and return its path."""
    return generate_dirty_shop().save(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a dataset of empty tables and return its path."""
    return Shop().save(tmp_path_factory.mktemp("empty"))
