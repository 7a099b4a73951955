"""Versioned-cell and keyed-table jobs against independent DuckDB SQL at sf0.01."""

import pytest

from clickflow.plans import cells, keyed
from tests.compare import assert_same, data_dir, duck

CELL_CASES = [
    "apply_column_deletes", "apply_row_deletes", "latest_cell_versions", "raw_cell_versions",
    "get_cell_rows", "select_cell_columns", "cells_as_of", "filter_cells", "page_cell_columns",
    "cells_in_time_range", "scan_rows_limit", "scan_rows_reverse", "count_live_rows", "apply_retention",
    "counter_totals", "counter_steps", "append_values", "cells_visible_to", "relabel_cells",
    "decode_cell_values", "current_cell_rows", "put_student_cells",
]
KEYED_CASES = ["load_keyed_rows", "keyed_range_read", "save_students", "select_student_names",
               "find_student_by_name"]


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name", CELL_CASES)
def test_cells_match_sql(spark, con, name):
    df = getattr(cells, name)(spark, data_dir("sf0.01"))
    assert assert_same(df, con, getattr(cells, name.upper() + "_SQL")) > 0


@pytest.mark.parametrize("name", KEYED_CASES)
def test_keyed_match_sql(spark, con, name):
    df = getattr(keyed, name)(spark, data_dir("sf0.01"))
    assert assert_same(df, con, getattr(keyed, name.upper() + "_SQL")) > 0
