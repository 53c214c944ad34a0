import os

import pytest
from vecspark.operators import cells, nearest
from vecspark.plans import shared
from vecspark.session import build_session

_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session(local_cores=min(8, os.cpu_count()), settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
