"""Ingest, SQL store and streaming jobs against independent DuckDB SQL at sf0.01."""

import pytest

from clickflow.plans import ingest
from tests.compare import data_dir, duck


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


def test_ingest_rerun_adds_nothing(spark):
    first = ingest.ingest_log_history(spark, data_dir("sf0.001")).count()
    again = ingest.ingest_log_history(spark, data_dir("sf0.001")).count()
    assert first == again > 0
