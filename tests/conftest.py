import os
from pathlib import Path
from uuid import uuid4

import pytest

from spinmart.session import build_session
from spinmart.storage.database import Database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "spinmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Daylight saving and a half-hour offset expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def database(spark) -> Database:
    return Database.temporary(spark, "test")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins, so every lookup is treated as too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def tiny_splits(spark):
    """Give every file its own scan task, so a few files simulate a scan over many."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount `tmp_path` in a Hadoop ViewFs mount table and yield its URI."""
    mount_table = f"table{uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark.conf.set(link_key, tmp_path.as_uri())
    yield f"viewfs://{mount_table}/data"
    spark.conf.unset(link_key)
