import os
import tempfile

import pytest

from tillroll.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def source(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillroll-tests-")
    session = build_session(
        "tillroll-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.tillroll.workspace": os.path.join(scratch, "workspace"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "catalog"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tillroll-case-")
