import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from ferrybook import Warehouse, build_session
from tests.support import DataFrameFactory, make_frame


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ferrybook.serviceTasks": "3",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    cloudpickle.register_pickle_by_value(tests)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> DataFrameFactory:
    return partial(make_frame, spark)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(params=["whole keys", "sliced keys"])
def any_key_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the default hot-key threshold, and with keys of more than three rows treated as hot."""
    if request.param == "sliced keys":
        spark.conf.set("spark.ferrybook.hotKeyRows", "3")
    yield
    spark.conf.unset("spark.ferrybook.hotKeyRows")
