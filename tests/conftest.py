import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from dimforge.session import checkpoint_root


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("dimforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def new_folder(spark) -> str:
    """A new folder below the checkpoint root for run output."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="t-", dir=root)


@pytest.fixture()
def scratch(spark) -> str:
    """A new folder for one test."""
    return new_folder(spark)
