import os
import time

import pytest

from tickloom.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the process time zone. The session time zone deliberately has an
    # unusual offset, so that every test also checks that results do not depend on it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = get_session(
        "local[*]",
        {
            # Test queries are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
