import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from clickflow.session import build_session

    ckpt = tempfile.mkdtemp(prefix="clickflow-test-")
    s = build_session("clickflow-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "8g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
