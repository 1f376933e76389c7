import pytest
from pyspark.sql import SparkSession

from shoplake.session import build_session
from shoplake.streaming.feeds import Schedule
from shoplake.workspace import SHARED_FOLDER_SETTING
from tests import odd_shop
from tests.support import sample_shop_dir, write_shop

# Tuned for a long-lived JVM that runs many small jobs.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        # Skip checksum files, which would double the thousands of tiny files the tests write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Fail any job that plans a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        "spark.log.level": "FATAL",
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def shops(tmp_path_factory) -> dict[str, str]:
    """Return the raw table directories for the sample, edge-case and empty datasets."""
    return {
        "sample": sample_shop_dir("sf0.001"),
        "odd": write_shop(tmp_path_factory.mktemp("odd"), **odd_shop.tables()),
        "empty": write_shop(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def schedule(tmp_path) -> Schedule:
    return Schedule(str(tmp_path / "progress"))
