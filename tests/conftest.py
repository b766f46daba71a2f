"""Shared pytest fixtures for the Spark session and test data."""

import os
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from holdfast.operators import ordering, skew
from holdfast.operators.skew import HEAVY_ROWS_SETTING
from holdfast.operators.texts import BROADCAST_BYTES_SETTING
from holdfast.runtime import build_session
from tests.awkward import write_edge_case_tables
from tests.support import LengthEncoder


@pytest.fixture(scope="session")
def spark():
    """Yield a local session with task retries and an unusual time zone to expose time zone bugs."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder of the sample data", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Write small edge-case tables to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def sentence_model(monkeypatch):
    """Stub the optional `sentence_transformers` dependency."""
    stub_module = SimpleNamespace(
        SentenceTransformer=lambda name, device: LengthEncoder()
    )
    monkeypatch.setitem(sys.modules, "sentence_transformers", stub_module)


@pytest.fixture
def large_scale_plans(spark, monkeypatch):
    """Lower thresholds so small data uses the plans for skew, huge dictionaries and many slices."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 3)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEY_BYTES", 100)
    settings = {HEAVY_ROWS_SETTING: "12", BROADCAST_BYTES_SETTING: "7000"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["ordinary", "large_scale"])
def either_plan(request):
    """Run a test once with the default query plans and once with those for large, skewed data."""
    if request.param == "large_scale":
        request.getfixturevalue("large_scale_plans")
