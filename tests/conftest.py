import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from linkrank.session import build_session
from tests import awkward_site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        # Let the sessions of parallel test cases share compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return awkward_site.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_site.tables()
    )


@pytest.fixture(scope="session")
def threads():
    pool = ThreadPoolExecutor(max_workers=5)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def started_cases():
    return {}


@pytest.fixture
def in_parallel(request, spark, threads, started_cases):
    """Run ``check(session, **parameters)`` for the current case of a parametrized test.

    Spark jobs on tiny inputs are mostly idle, so the first case submits all selected cases of the test
    to a thread pool, each with its own session.
    """

    def run(check):
        for case in request.session.items:
            if case.function is request.function and case not in started_cases:
                started_cases[case] = threads.submit(
                    check, spark.newSession(), **case.callspec.params
                )
        started_cases[request.node].result()

    return run
