"""Spark session and directory fixtures shared by all tests."""

from __future__ import annotations

import os
from itertools import pairwise
from pathlib import Path

import pytest

from tests.builders import make_df
from tillwatch.ordering.blocks import BLOCK_ROWS_SETTING
from tillwatch.session import build_session
from tillwatch.sources.layout import Layout
from tillwatch.sources.topics import PARQUET, Topic
from tillwatch.streaming.runner import Feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a half-hour UTC offset so that code that depends on the session time zone fails.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def block_rows(spark):
    """Yield a setter for the block size, so that a few hundred rows can be partitioned as billions would be."""
    yield lambda n_rows: spark.conf.set(BLOCK_ROWS_SETTING, n_rows)
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture
def at(tmp_path) -> Layout:
    return Layout(str(tmp_path / "out"))


@pytest.fixture
def feed(tmp_path) -> Feed:
    return Feed(
        str(tmp_path / "source"), str(tmp_path / "restart"), PARQUET, drain=True
    )


@pytest.fixture
def play(spark, feed):
    """Return a function that runs a service batch by batch, restarting after each batch and replaying the second.

    Spark replays a batch whose commit marker is missing, as happens if the service crashes just before writing it.
    """

    def run_batches(schema, rows, batch_boundaries, start_query):
        for batch_id, (start, end) in enumerate(
            pairwise([0, *batch_boundaries, len(rows)])
        ):
            Topic(spark, feed.source, schema, PARQUET).publish(
                make_df(spark, schema, rows[start:end][::-1]), batch_id
            )
            start_query().awaitTermination()
            if batch_id == 1:
                commits_dir = Path(feed.restart, "progress", "commits")
                latest_commit = max(
                    int(marker.name) for marker in commits_dir.glob("[0-9]*")
                )
                for marker in (
                    commits_dir / str(latest_commit),
                    commits_dir / f".{latest_commit}.crc",
                ):
                    marker.unlink(missing_ok=True)
                start_query().awaitTermination()

    return run_batches
