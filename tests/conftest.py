import os
from contextlib import ExitStack

import pytest

from recallhouse.session import build_session, temporarily
from tests.samples import LARGE_SCALE_SETTINGS, generate_edge_case_tables, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "recallhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporarily(spark, settings))


@pytest.fixture
def as_if_huge(configure):
    configure(LARGE_SCALE_SETTINGS)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )
