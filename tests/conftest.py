"""Shared fixtures: one local session, the test-data folders, and hand-made tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from carepath import schemas
from carepath.config import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="carepath-tests-")
    session = build_session(
        "local[4]",
        app_name="carepath-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": scratch,
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch}/derby.log",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="carepath-case-")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


@pytest.fixture()
def edge_tables(spark):
    """Small hand-made raw tables; some rows break the load rules on purpose."""
    patients = spark.createDataFrame(
        [("p1", "f", 70), ("p2", "M", 40), ("p3", None, 55), ("p4", "X", 121)], schemas.PATIENTS)
    encounters = spark.createDataFrame([
        ("e1", "p1", ts("2024-01-01 00:00:00"), ts("2024-01-02 12:00:00"), True),
        ("e2", "p1", ts("2024-02-01 00:00:00"), ts("2024-02-01 06:00:00"), False),
        ("e3", "p2", ts("2024-03-01 00:00:00"), None, False),
        ("e4", "p3", ts("2024-04-02 00:00:00"), ts("2024-04-01 00:00:00"), None),
        ("e5", "p9", ts("2024-05-01 00:00:00"), ts("2024-05-02 00:00:00"), True),
    ], schemas.ENCOUNTERS)
    labs = spark.createDataFrame([
        (1, "e1", "Glucose", 100.0, ts("2024-01-01 08:00:00")),
        (2, "e1", "GLUCOSE", 141.0, ts("2024-01-05 08:00:00")),
        (3, "e1", "wbc", None, ts("2024-01-01 08:00:00")),
        (4, "e2", "sodium", 140.0, ts("2024-02-01 01:00:00")),
        (5, "e4", "hemoglobin", 12.55, ts("2024-04-02 01:00:00")),
        (6, "e9", "wbc", 5.0, ts("2024-06-01 00:00:00")),
    ], schemas.LABS)
    return {"patients": patients, "encounters": encounters, "labs": labs}
