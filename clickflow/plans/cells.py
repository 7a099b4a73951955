"""Jobs over the versioned cell store (``cells``) and its edits (``cell_edits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.cellbytes import CONVERTERS
from clickflow.operators import cells as C
from clickflow.session import table_path
from clickflow.sources.tables import read_table

VERSION_COLUMNS = ["row_key", "family", "qualifier", "ts", "seq", "value"]
# Per-column converters of stored bytes; every other column is UTF-8 text.
COLUMN_CONVERTERS = {"stat:pv": "long", "stat:visits": "long", "stat:score": "int"}
PROBE_ROW = "77700000000000000042"


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cells")


def _edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_edits")


def apply_column_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts that no column delete marker hides (every version kept)."""
    return C.without_column_deletes(_cells(spark, data_dir)).select(*VERSION_COLUMNS)


def apply_row_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts that no row delete marker hides (every version kept)."""
    return C.without_row_deletes(_cells(spark, data_dir)).select(*VERSION_COLUMNS)


def latest_cell_versions(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The newest ``n`` live versions of every column, numbered from 1."""
    versions = C.newest_live_versions(_cells(spark, data_dir), n)
    return versions.select(*VERSION_COLUMNS, "version")


def raw_cell_versions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Raw read: the newest ``n`` records per column, markers and hidden puts kept."""
    out = C.raw_versions(_cells(spark, data_dir), n)
    return out.select("row_key", "family", "qualifier", "ts", "seq", "op", "value", "rank")


def get_cell_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point lookups: current columns of each key of a key table (here: edited rows)."""
    return C.get_rows(_cells(spark, data_dir), _edits(spark, data_dir).select("row_key"))


def select_cell_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live versions of the whole 'stat' family and of the column 'info:lg'."""
    chosen = C.select_columns(_cells(spark, data_dir), ["stat"], [("info", "lg")])
    return C.live_versions(_with_row_markers(spark, data_dir, chosen)).select(
        "row_key", "family", "qualifier", "ts", "value")


def _with_row_markers(spark: SparkSession, data_dir: str, chosen: DataFrame) -> DataFrame:
    """A column selection plus every row marker (row deletes hide any column)."""
    markers = _cells(spark, data_dir).where(F.col("op") == "delete_row")
    return chosen.unionByName(markers)


def cells_as_of(spark: SparkSession, data_dir: str, at: int = 1773532800000) -> DataFrame:
    """The value each column had at time ``at``."""
    return C.as_of(C.live_versions(_cells(spark, data_dir)), at)


def filter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live versions with row prefix '00', qualifier prefix 't' and value > 'h' (bytes)."""
    v = C.live_versions(_cells(spark, data_dir))
    cond = (F.col("row_key").startswith("00") & F.col("qualifier").startswith("t")
            & (F.col("value") > F.lit(bytearray(b"h"))))
    return C.filter_cells(v, cond).select("row_key", "family", "qualifier", "ts", "value")


def page_cell_columns(spark: SparkSession, data_dir: str, limit: int = 2, offset: int = 1) -> DataFrame:
    """Columns ``offset .. offset+limit-1`` of each row (family, qualifier order)."""
    out = C.page_columns(C.current_versions(_cells(spark, data_dir)), limit, offset)
    return out.select("row_key", "family", "qualifier", "ts", "value", "position")


def cells_in_time_range(spark: SparkSession, data_dir: str, start: int = 1772323200000,
                        end: int = 1772928000000) -> DataFrame:
    """Live versions with ``start <= ts < end``."""
    v = C.in_time_range(C.live_versions(_cells(spark, data_dir)), start, end)
    return v.select(*VERSION_COLUMNS)


def scan_rows_limit(spark: SparkSession, data_dir: str, start: str = "005", n: int = 10) -> DataFrame:
    """All current columns of the first ``n`` rows at or after ``start``."""
    out = C.scan_rows(C.current_versions(_cells(spark, data_dir)), start, n)
    return out.select("row_key", "family", "qualifier", "ts", "value")


def scan_rows_reverse(spark: SparkSession, data_dir: str, start: str = "005", n: int = 10) -> DataFrame:
    """All current columns of the last ``n`` rows at or before ``start``."""
    out = C.scan_rows(C.current_versions(_cells(spark, data_dir)), start, n, reverse=True)
    return out.select("row_key", "family", "qualifier", "ts", "value")


def count_live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows that still have a live cell."""
    return C.count_rows(_cells(spark, data_dir))


def apply_retention(spark: SparkSession, data_dir: str, now_ms: int = 1775001600000) -> DataFrame:
    """Compaction effect of the family policies, written as the compacted table."""
    kept = C.retained_versions(_cells(spark, data_dir), read_table(spark, data_dir, "family_policy"), now_ms)
    out = table_path(spark, data_dir, "cells_compacted")
    table = kept.select(*VERSION_COLUMNS)
    table.write.mode("overwrite").parquet(out)
    return spark.read.schema(table.schema).parquet(out)


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter values after all increments."""
    return C.counter_totals(_cells(spark, data_dir), _edits(spark, data_dir))


def counter_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter value after each applying increment."""
    return C.counter_steps(_cells(spark, data_dir), _edits(spark, data_dir))


def append_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell text after all appends."""
    return C.append_values(_cells(spark, data_dir), _edits(spark, data_dir))


def cells_visible_to(spark: SparkSession, data_dir: str, auths: tuple[str, ...] = ("staff", "eu")) -> DataFrame:
    """Live versions whose label rule the given labels satisfy (or unlabelled)."""
    v = C.filter_by_labels(C.live_versions(_cells(spark, data_dir)), list(auths))
    return v.select(*VERSION_COLUMNS)


def relabel_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the probe's 'stat' family relabelled [['audit']]."""
    c = _cells(spark, data_dir)
    pred = (F.col("row_key") == PROBE_ROW) & (F.col("family") == "stat")
    return C.relabel(c, pred, [["audit"]]).select("row_key", "family", "qualifier", "ts", "seq", "op", "visibility")


def decode_cell_values(spark: SparkSession, data_dir: str, max_length: int = 64) -> DataFrame:
    """Current values decoded per column converter, text cut to ``max_length`` characters."""
    converters = {column: CONVERTERS[kind] for column, kind in COLUMN_CONVERTERS.items()}
    out = C.decode_values(C.current_versions(_cells(spark, data_dir)), converters, CONVERTERS["text"], max_length)
    return out.select("row_key", "family", "qualifier", "text")


def current_cell_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot: one row per live row key with all its current values."""
    return C.row_maps(C.current_versions(_cells(spark, data_dir)))


def put_student_cells(spark: SparkSession, data_dir: str, ts: int = 1775001600000) -> DataFrame:
    """Save calls recorded as 'info' cells of their student row."""
    saves = read_table(spark, data_dir, "student_saves")
    cols = {"name": F.encode("name", "UTF-8"), "age": F.encode(F.col("age").cast("string"), "UTF-8")}
    out = C.put_rows(saves, "id", "info", cols, ts)
    return out.select("row_key", "family", "qualifier", "ts", "value", "seq")


# --- reference SQL (DuckDB) ---------------------------------------------------

LIVE_SQL = """
WITH live AS (
  SELECT p.* FROM cells p
  WHERE p.op = 'put'
    AND NOT EXISTS (SELECT 1 FROM cells m WHERE m.op = 'delete_column' AND m.row_key = p.row_key
                    AND m.family IS NOT DISTINCT FROM p.family AND m.qualifier IS NOT DISTINCT FROM p.qualifier
                    AND m.ts >= p.ts)
    AND NOT EXISTS (SELECT 1 FROM cells m WHERE m.op = 'delete_row' AND m.row_key = p.row_key AND m.ts >= p.ts)
), versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY seq DESC) AS rn FROM live)
  WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rn FROM versions)
  WHERE rn = 1
)
"""

APPLY_COLUMN_DELETES_SQL = """
SELECT row_key, family, qualifier, ts, seq, value FROM cells p WHERE op = 'put'
  AND NOT EXISTS (SELECT 1 FROM cells m WHERE m.op = 'delete_column' AND m.row_key = p.row_key
                  AND m.family IS NOT DISTINCT FROM p.family AND m.qualifier IS NOT DISTINCT FROM p.qualifier
                  AND m.ts >= p.ts)
"""

APPLY_ROW_DELETES_SQL = """
SELECT row_key, family, qualifier, ts, seq, value FROM cells p WHERE op = 'put'
  AND NOT EXISTS (SELECT 1 FROM cells m WHERE m.op = 'delete_row' AND m.row_key = p.row_key AND m.ts >= p.ts)
"""

LATEST_CELL_VERSIONS_SQL = LIVE_SQL + """
SELECT row_key, family, qualifier, ts, seq, value, CAST(version AS INTEGER) AS version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS version FROM versions)
WHERE version <= 3
"""

RAW_CELL_VERSIONS_SQL = """
SELECT row_key, family, qualifier, ts, seq, op, value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rank FROM cells)
WHERE rank <= 5
"""

GET_CELL_ROWS_SQL = LIVE_SQL + """
SELECT row_key, map_from_entries(list(struct_pack(k := coalesce(family, '') || ':' || coalesce(qualifier, ''), v := value))) AS columns
FROM cur WHERE row_key IN (SELECT row_key FROM cell_edits) GROUP BY row_key
"""

SELECT_CELL_COLUMNS_SQL = LIVE_SQL + """
SELECT row_key, family, qualifier, ts, value FROM versions
WHERE family = 'stat' OR (family = 'info' AND qualifier = 'lg')
"""

CELLS_AS_OF_SQL = LIVE_SQL + """
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rn
  FROM versions WHERE ts <= 1773532800000) WHERE rn = 1
"""

FILTER_CELLS_SQL = LIVE_SQL + """
SELECT row_key, family, qualifier, ts, value FROM versions
WHERE starts_with(row_key, '00') AND starts_with(qualifier, 't') AND value > from_hex('68')
"""

PAGE_CELL_COLUMNS_SQL = LIVE_SQL + """
SELECT row_key, family, qualifier, ts, value, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY family NULLS FIRST, qualifier NULLS FIRST) - 1 AS position FROM cur)
WHERE position BETWEEN 1 AND 2
"""

CELLS_IN_TIME_RANGE_SQL = LIVE_SQL + """
SELECT row_key, family, qualifier, ts, seq, value FROM versions WHERE ts >= 1772323200000 AND ts < 1772928000000
"""

SCAN_ROWS_LIMIT_SQL = LIVE_SQL + """
SELECT row_key, family, qualifier, ts, value FROM cur
WHERE row_key IN (SELECT DISTINCT row_key FROM cur WHERE row_key >= '005' ORDER BY row_key LIMIT 10)
"""

SCAN_ROWS_REVERSE_SQL = LIVE_SQL + """
SELECT row_key, family, qualifier, ts, value FROM cur
WHERE row_key IN (SELECT DISTINCT row_key FROM cur WHERE row_key <= '005' ORDER BY row_key DESC LIMIT 10)
"""

COUNT_LIVE_ROWS_SQL = LIVE_SQL + "SELECT count(DISTINCT row_key) AS row_count FROM live"

APPLY_RETENTION_SQL = LIVE_SQL + """
, r AS (SELECT v.*, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rk,
               p.max_versions, p.ttl_s, p.min_versions
        FROM versions v LEFT JOIN family_policy p USING (family))
SELECT row_key, family, qualifier, ts, seq, value FROM r
WHERE max_versions IS NULL OR NOT (
  rk > max_versions
  OR ((( ttl_s IS NOT NULL AND ts + 1000 * ttl_s <= 1775001600000) OR (ttl_ms IS NOT NULL AND ts + ttl_ms <= 1775001600000))
      AND rk > min_versions))
"""

_BASE_SQL = LIVE_SQL + """
, coords AS (SELECT DISTINCT row_key, family, qualifier FROM cell_edits WHERE kind = '{kind}')
, base AS (SELECT c.row_key, c.family, c.qualifier, cur.seq AS base_seq, cur.value AS base_value
           FROM coords c LEFT JOIN cur USING (row_key, family, qualifier))
"""

_LONG = ("CASE WHEN octet_length(base_value) = 8 THEN CAST(CAST(('0x' || hex(base_value)) AS UBIGINT) AS HUGEINT) "
         "- CASE WHEN CAST(('0x' || hex(base_value)) AS UBIGINT) >= 9223372036854775808 "
         "THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END ELSE 0 END")

COUNTER_TOTALS_SQL = _BASE_SQL.format(kind="incr") + f"""
SELECT b.row_key, b.family, b.qualifier,
  CAST({_LONG} + coalesce((SELECT sum(coalesce(e.amount, 1)) FROM cell_edits e
    WHERE e.kind = 'incr' AND e.row_key = b.row_key AND e.family = b.family AND e.qualifier = b.qualifier
      AND (b.base_seq IS NULL OR e.seq > b.base_seq)), 0) AS BIGINT) AS total
FROM base b
"""

COUNTER_STEPS_SQL = _BASE_SQL.format(kind="incr") + f"""
, a AS (SELECT e.row_key, e.family, e.qualifier, e.seq, coalesce(e.amount, 1) AS amount, {_LONG} AS base
        FROM cell_edits e JOIN base b USING (row_key, family, qualifier)
        WHERE e.kind = 'incr' AND (b.base_seq IS NULL OR e.seq > b.base_seq))
SELECT row_key, family, qualifier, seq,
       CAST(base + sum(amount) OVER (PARTITION BY row_key, family, qualifier ORDER BY seq) AS BIGINT) AS value_after
FROM a
"""

APPEND_VALUES_SQL = _BASE_SQL.format(kind="append") + """
SELECT b.row_key, b.family, b.qualifier,
  coalesce(try(decode(b.base_value)), '') || coalesce((SELECT string_agg(coalesce(e.fragment, ''), '' ORDER BY e.seq) FROM cell_edits e
    WHERE e.kind = 'append' AND e.row_key = b.row_key AND e.family = b.family AND e.qualifier = b.qualifier
      AND (b.base_seq IS NULL OR e.seq > b.base_seq)), '') AS value
FROM base b
"""

CELLS_VISIBLE_TO_SQL = LIVE_SQL + """
SELECT row_key, family, qualifier, ts, seq, value FROM versions
WHERE visibility IS NULL
   OR len(list_filter(visibility, lambda r: len(list_filter(r, lambda l: NOT list_contains(['staff', 'eu'], l))) = 0)) > 0
"""

RELABEL_CELLS_SQL = """
SELECT row_key, family, qualifier, ts, seq, op,
       CASE WHEN row_key = '77700000000000000042' AND family = 'stat' THEN [['audit']] ELSE visibility END AS visibility
FROM cells
"""

DECODE_CELL_VALUES_SQL = LIVE_SQL + """
SELECT row_key, family, qualifier, left(CASE
  WHEN coalesce(family, '') || ':' || coalesce(qualifier, '') IN ('stat:pv', 'stat:visits') THEN
    CASE WHEN octet_length(value) = 8 THEN CAST(CAST(CAST(('0x' || hex(value)) AS UBIGINT) AS HUGEINT)
      - CASE WHEN CAST(('0x' || hex(value)) AS UBIGINT) >= 9223372036854775808 THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS VARCHAR) END
  WHEN coalesce(family, '') || ':' || coalesce(qualifier, '') = 'stat:score' THEN
    CASE WHEN octet_length(value) = 4 THEN CAST(CAST(('0x' || hex(value)) AS BIGINT)
      - CASE WHEN CAST(('0x' || hex(value)) AS BIGINT) >= 2147483648 THEN 4294967296 ELSE 0 END AS VARCHAR) END
  ELSE try(decode(value)) END, 64) AS text
FROM cur
"""

CURRENT_CELL_ROWS_SQL = LIVE_SQL + """
SELECT row_key, map_from_entries(list(struct_pack(k := coalesce(family, '') || ':' || coalesce(qualifier, ''), v := value))) AS columns,
       CAST(count(*) AS INTEGER) AS column_count
FROM cur GROUP BY row_key
"""

PUT_STUDENT_CELLS_SQL = """
WITH w AS (
  SELECT CAST(id AS VARCHAR) AS row_key, 'name' AS qualifier, encode(name) AS value, seq FROM student_saves
  WHERE id IS NOT NULL AND name IS NOT NULL
  UNION ALL
  SELECT CAST(id AS VARCHAR), 'age', encode(CAST(age AS VARCHAR)), seq FROM student_saves
  WHERE id IS NOT NULL AND age IS NOT NULL
)
SELECT row_key, 'info' AS family, qualifier, CAST(1775001600000 AS BIGINT) AS ts, value, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY seq DESC) AS rn FROM w) WHERE rn = 1
"""
