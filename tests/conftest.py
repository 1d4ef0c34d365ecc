import datetime as dt
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

BASE_TS = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tidelog.session import build_session

    conf = {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"}
    s = build_session("tidelog-tests", master="local[*]", conf=conf)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="tidelog-ckpt-")
        s.conf.set("spark.checkpoint.dir", folder)
        s.sparkContext.setCheckpointDir(folder)
    yield s
    s.stop()


def topic_rows(spark, rows, topic="t"):
    """Topic-shaped DataFrame from ``(key, value, partition, offset, seconds)`` tuples.

    ``seconds`` is the broker time as seconds after a fixed start.
    """
    from tidelog.sources.topics import TOPIC_SCHEMA

    data = [(k, v, topic, p, o, BASE_TS + dt.timedelta(seconds=s), 1) for k, v, p, o, s in rows]
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def in_order(rows):
    """Rows sorted in arrival order (seconds, partition, offset)."""
    return sorted(rows, key=lambda r: (r[4], r[2], r[3]))
