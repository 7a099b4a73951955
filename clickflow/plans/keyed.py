"""Keyed-table jobs: loading keyed text rows, range reads, upserts, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import keyed, lookup
from clickflow.session import table_path, work_path
from clickflow.sources.tables import read_table


def load_keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """'id name age' lines loaded into a table keyed by id (a later line wins), written."""
    rows = keyed.load_keyed_rows(read_table(spark, data_dir, "keyed_lines"), ["file_name", "line_no"])
    out = table_path(spark, data_dir, "keyed_rows")
    rows.write.mode("overwrite").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def keyed_range_read(spark: SparkSession, data_dir: str, start: str = "1", stop: str = "3") -> DataFrame:
    """Loaded rows with ``start <= id < stop`` in byte order."""
    rows = keyed.load_keyed_rows(read_table(spark, data_dir, "keyed_lines"), ["file_name", "line_no"])
    return lookup.key_range(rows, "id", start, stop).select("id", "name", "age")


def save_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save calls applied to the students table (insert or replace by id).

    Saves without an id are rejected.  The result is written as a new table
    version, never over the table being read.
    """
    saves = read_table(spark, data_dir, "student_saves").where(F.col("id").isNotNull())
    latest = lookup.latest_by_key(saves, ["id"], ["seq"]).select("id", "name", "age")
    merged = lookup.upsert(read_table(spark, data_dir, "students").select("id", "name", "age"), latest, ["id"])
    out = work_path(spark, "tables", "students", fresh=True)
    merged.write.parquet(out)
    return spark.read.schema(merged.schema).parquet(out)


def select_student_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name column of the students table, as stored."""
    return read_table(spark, data_dir, "students").select("name")


def find_student_by_name(spark: SparkSession, data_dir: str, name: str = "Lozu") -> DataFrame:
    """The student with the smallest id whose name equals ``name`` exactly, or no row."""
    return lookup.lookup_first(read_table(spark, data_dir, "students"), "name", name, ["id"]).select(
        "id", "name", "age")


# --- reference SQL (DuckDB) ---------------------------------------------------

LOADED_SQL = """
WITH p AS (SELECT file_name, line_no, string_split(line, ' ') AS parts FROM keyed_lines),
v AS (SELECT parts[1] AS id, parts[2] AS name, CAST(parts[3] AS INTEGER) AS age, file_name, line_no FROM p
      WHERE len(parts) = 3 AND parts[1] <> '' AND regexp_full_match(parts[3], '-?[0-9]+')
        AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL),
loaded AS (SELECT id, name, age FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) AS rn FROM v) WHERE rn = 1)
"""

LOAD_KEYED_ROWS_SQL = LOADED_SQL + "SELECT id, name, age FROM loaded"

KEYED_RANGE_READ_SQL = LOADED_SQL + "SELECT id, name, age FROM loaded WHERE id >= '1' AND id < '3'"

SAVE_STUDENTS_SQL = """
WITH l AS (SELECT id, name, age FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM student_saves WHERE id IS NOT NULL)
  WHERE rn = 1)
SELECT id, name, age FROM students WHERE id NOT IN (SELECT id FROM l)
UNION ALL SELECT id, name, age FROM l
"""

SELECT_STUDENT_NAMES_SQL = "SELECT name FROM students"

FIND_STUDENT_BY_NAME_SQL = "SELECT id, name, age FROM students WHERE name = 'Lozu' ORDER BY id LIMIT 1"
