from contextvars import Context

import pytest
from pyspark.sql import SparkSession

from flatmarket.queries.inputs import Inputs
from flatmarket.session import build_session, local_settings
from tests import odd_tables
from tests.support import MAX_STAGE_ATTEMPTS, make_sale


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            **local_settings(),
            "spark.stage.maxConsecutiveAttempts": str(MAX_STAGE_ATTEMPTS),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def no_sales_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("no_sales"), mutations=[])


@pytest.fixture(scope="session")
def one_sale_dir(tmp_path_factory) -> str:
    """The only sale is a test sale, so there is nothing to learn from."""
    return odd_tables.write(
        tmp_path_factory.mktemp("one_sale"), mutations=[make_sale()]
    )


@pytest.fixture(scope="session")
def finished_steps() -> dict:
    return {}


@pytest.fixture
def shared_first_steps(finished_steps, monkeypatch) -> None:
    """Dozens of queries begin by building the same sales and cells. Build them once per data folder."""

    def once_per_folder(step):
        def shared(inputs: Inputs):
            key = step.__name__, inputs.data_dir
            if key not in finished_steps:
                # In a context of its own, the step's tables outlive the query that asked for it.
                finished_steps[key] = Context().run(step, inputs)
            return finished_steps[key]

        return shared

    for name in (
        "sales",
        "split_sales",
        "network",
        "split_sales_by_station",
        "market",
        "scored_months",
    ):
        monkeypatch.setattr(Inputs, name, once_per_folder(getattr(Inputs, name)))
