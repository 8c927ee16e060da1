"""Shared fixtures for the SparkSession and test data directories."""

from __future__ import annotations

import pytest

from fleetmart import Warehouse, build_session
from fleetmart.sources.schemas import SCHEMAS
from tests import awkward_tables
from tests.support import add_parquet_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a DST time zone, as results must not depend on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return _write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def non_finite_dir(tmp_path_factory):
    tables = awkward_tables.generate_tables()
    tables["zabbix_export"] += awkward_tables.non_finite_samples()
    return _write_tables(tmp_path_factory.mktemp("non_finite"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


def _write_tables(folder, tables):
    for name, rows in tables.items():
        add_parquet_file(folder, name, rows[::2])
        add_parquet_file(folder, name, rows[1::2])
    return str(folder)
