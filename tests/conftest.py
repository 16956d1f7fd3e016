import pytest

from acequia.operators import graph, outliers, proximity, similarity, skew
from acequia.runtime import build_session
from acequia.sources import csv_pieces
from acequia.sources.warehouse import Warehouse
from tests.odd_rows import load_with_edge_cases
from tests.support import get_data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Write the tables at the smallest scale factor, with handwritten edge-case rows added."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **load_with_edge_cases(get_data_dir("sf0.001"))
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the code paths for very large tables."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 5)
    monkeypatch.setattr(graph, "REMAINDER_LINKS", 0)
    monkeypatch.setattr(outliers, "MAX_RUNS", 8)
    monkeypatch.setattr(proximity, "WITNESSES", 2)
    monkeypatch.setattr(similarity, "MAX_BLOCK_TEXTS", 20)
    monkeypatch.setattr(csv_pieces, "WHOLE_FILE_BYTES", 20)
    monkeypatch.setattr(csv_pieces, "PIECE_RECORDS", 3)


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Run a test twice: with the default size thresholds and with the ``as_if_huge`` overrides."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
