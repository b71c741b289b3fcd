import os
from pathlib import Path

import pytest

from shoptrail import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shoptrail-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This time zone has a 30-minute DST gap within the test data's date range.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The suite has many short tests, so favor fast JIT compilation over peak performance.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages "
                f"-Dderby.stream.error.file={tmp_path_factory.getbasetemp() / 'derby.log'}"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_shop(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small_shop(data_dir) -> str:
    return str(data_dir / "sf0.01")
