import os
from contextlib import ExitStack
from functools import partial

import pytest
from hypothesis import settings

from brandweave.session import build_session
from brandweave.workspace import run_concurrently
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables

settings.register_profile(
    "reproducible", deadline=None, database=None, derandomize=True
)
settings.load_profile("reproducible")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "brandweave-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as cleanup:

        def override_conf(overrides):
            for key, value in overrides.items():
                if (previous_value := spark.conf.get(key, None)) is None:
                    cleanup.callback(spark.conf.unset, key)
                else:
                    cleanup.callback(spark.conf.set, key, previous_value)
                spark.conf.set(key, str(value))

        yield override_conf


def sample_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def on_all_tables(spark, sample, odd, empty, tmp_path):
    """Return a decorator that runs `check(data, output_dir)` concurrently on the sample, edge-case and empty tables."""

    def run_check(check):
        datasets = {"sample": sample, "odd": odd, "empty": empty}
        run_concurrently(
            spark,
            *(
                partial(check, data, str(tmp_path / name))
                for name, data in datasets.items()
            ),
        )

    return run_check
