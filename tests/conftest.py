"""Shared Spark session for the tests: local, small shuffles, its own lake folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from letrado.session import build_session


@pytest.fixture(scope="session")
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(workdir):
    session = build_session(
        "local[4]",
        app_name="letrado-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(workdir, "checkpoints"),
            "spark.letrado.lake.root": os.path.join(workdir, "lake"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def fresh_lake(spark):
    """Point the session at a lake folder of its own for one test."""
    before = spark.conf.get("spark.letrado.lake.root")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.letrado.lake.root", folder)
    yield folder
    spark.conf.set("spark.letrado.lake.root", before)
