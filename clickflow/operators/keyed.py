"""Keyed text rows: parsing 'id name age' lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.text import SIGNED_DIGITS, part, split_all
from clickflow.operators.lookup import latest_by_key


def parse_keyed_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = (), sep: str = " ") -> DataFrame:
    """Valid lines as (id, name, age): exactly three parts cut at every ``sep``,
    a non-empty id and an integer age.  Invalid lines are dropped."""
    parts = split_all(F.col(line), re.escape(sep))
    age = part(parts, 2)
    valid = ((F.size(parts) == 3) & (part(parts, 0) != "") & age.rlike(SIGNED_DIGITS)
             & age.try_cast("int").isNotNull())
    return lines.where(valid).select(*keep, part(parts, 0).alias("id"), part(parts, 1).alias("name"),
                                     age.try_cast("int").alias("age"))


def load_keyed_rows(lines: DataFrame, order: list[str], sep: str = " ") -> DataFrame:
    """One row per id: its last valid line by ``order``."""
    parsed = parse_keyed_lines(lines, keep=tuple(order), sep=sep)
    return latest_by_key(parsed, ["id"], order).select("id", "name", "age")
