"""Shared pytest options and fixtures."""

import pytest

from rowkeeper import Warehouse
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import sample_dir, start_session

DEFAULT_TABLES = "sf0.01,awkward-1,empty"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=DEFAULT_TABLES,
        help="the sets of tables on which the ready-made queries are tested, separated by commas",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        table_sets = metafunc.config.getoption("--tables", DEFAULT_TABLES).split(",")
        metafunc.parametrize("data_dir", table_sets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return the table directory for 'empty', 'awkward-SEED', or a TEST_DATA_DIR subdirectory."""
    kind, _, seed = request.param.partition("-")
    if kind == "empty":
        return write_empty_tables(tmp_path_factory.mktemp(kind))
    if kind == "awkward":
        return write_edge_case_tables(tmp_path_factory.mktemp(kind), int(seed))
    return sample_dir(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "ware house"))
