import os
from functools import cache

import pytest

from tests.awkward import generate_edge_case_tables
from tests.datasets import read_dataset, write_dataset
from tiffinhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # Cluster nodes often have no locale set. Use ASCII to catch code that relies on the default charset.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Dfile.encoding=US-ASCII",
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with daylight saving time to catch expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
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


@pytest.fixture
def many_partitions(set_conf):
    """Simulate large inputs by forcing multiple shuffle partitions and disabling automatic broadcast joins."""
    set_conf(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_folders():
    """Return the root directory of the sample exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def dataset(request, tmp_path_factory):
    """Return a cached dataset loader that accepts 'empty', 'awkward-<seed>', or a folder name in TEST_DATA_DIR."""

    @cache
    def load_dataset(name):
        if name == "empty":
            return write_dataset(tmp_path_factory.mktemp(name))
        if name.startswith("awkward-"):
            return write_dataset(
                tmp_path_factory.mktemp(name),
                **generate_edge_case_tables(int(name.partition("-")[2]))
            )
        folder = os.path.join(request.getfixturevalue("sample_folders"), name)
        if name == "odd" and not os.path.isdir(folder):
            pytest.skip("TEST_DATA_DIR has no folder 'odd'.")
        return read_dataset(folder)

    return load_dataset
