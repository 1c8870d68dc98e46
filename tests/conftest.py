"""Shared fixtures: the Spark session, test data directories and temporary config overrides."""

from contextlib import contextmanager

import pytest

from ridgeloom.runtime import CHECKPOINT_SETTING, MEMORY_BUDGET_SETTING
from ridgeloom.session import build_session
from tests.odd_tables import write_empty_tables, write_odd_tables
from tests.support import data_folder


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that the models are fitted to",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request):
    return data_folder(request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def small_tables():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_odd_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configured(spark):
    @contextmanager
    def override_conf(settings):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def output_of(monkeypatch, tmp_path):
    """Provide a helper that redirects a query module's output to a temp directory and returns its path."""

    def redirect_output(module):
        monkeypatch.setattr(
            module, "scratch_folder", lambda spark, label: str(tmp_path / "out")
        )
        return tmp_path / "out"

    return redirect_output


@pytest.fixture
def budget(configured):
    """Temporarily lower the memory budget so that small tables exercise the large-table code paths."""
    return lambda size: configured({MEMORY_BUDGET_SETTING: size})
