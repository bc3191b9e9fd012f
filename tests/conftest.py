"""Shared fixtures for the Spark session and the bronze tables."""

import os
import re
from pathlib import Path

import pytest

from tests import awkward_history
from tests.support import settings
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="Tables for the SQL comparisons: awkward, empty or a TEST_DATA_DIR folder",
    )


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "4g",
        # Query planning dominates test time, and there the optimizing JIT costs more than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes any timezone-naive timestamp that is treated as an instant.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_history.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_history.write(tmp_path_factory.mktemp("empty"), scale=0)


@pytest.fixture(scope="session")
def tables_dir(request):
    dataset = request.config.getoption("--tables", "awkward")
    if dataset in ("awkward", "empty"):
        return request.getfixturevalue(f"{dataset}_dir")
    return str(request.getfixturevalue("data_root") / dataset)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def executed_plan(capsys):
    """Provide a function that runs a query and returns its final plan, minus AQE initial plans."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        plan_lines, initial_plan_depth = [], None
        for line in capsys.readouterr().out.splitlines():
            depth = re.match(r"[ :+-]*", line).end()
            if initial_plan_depth is None or depth < initial_plan_depth:
                initial_plan_depth = depth if "== Initial Plan ==" in line else None
                plan_lines.append(line)
        return "\n".join(plan_lines)

    return get_final_plan
