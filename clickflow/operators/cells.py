"""Reads and maintenance over a versioned cell store kept as a change table.

A record is ``(row_key, family, qualifier, ts, seq, op, value, ttl_ms,
visibility)`` with ``op`` one of ``put``, ``delete_column``, ``delete_row``.
``seq`` is the write order.  Rules:

* A put is hidden by a column marker of its coordinate, or a row marker of its
  row, whose ``ts`` is at or after the put's ``ts``, whatever the write order.
* Live puts of one coordinate with equal ``ts`` form one version: the put with
  the largest ``seq`` wins.

Deletes become small per-key tables (the latest marker time per coordinate and
per row) joined back on the key, so no marker is ever compared with more than
its own key's puts.  The marker tables come from scans that read only the key
columns; the value bytes are read once, with the puts.  "Newest version" is a grouped ``max(struct(ts, seq, ...))``
and top-n uses the salted two-phase ranking of ``clickflow.operators.topn``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.cellbytes import utf8_text
from clickflow.operators.prefix import running_before
from clickflow.operators.topn import top_n

COORD = ["row_key", "family", "qualifier"]
PAYLOAD = ["seq", "value", "ttl_ms", "visibility"]


def _puts(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("op") == "put")


def _column_markers(cells: DataFrame) -> DataFrame:
    return (cells.where(F.col("op") == "delete_column")
            .groupBy(*COORD).agg(F.max("ts").alias("_col_del_ts")))


def _row_markers(cells: DataFrame) -> DataFrame:
    return (cells.where(F.col("op") == "delete_row")
            .groupBy("row_key").agg(F.max("ts").alias("_row_del_ts")))


def _join_row_markers(puts: DataFrame, markers: DataFrame) -> DataFrame:
    """Left-join each put to its row's latest row marker time.

    Spark splits the cells of a hot row over tasks only if both sides are shuffled for the join.
    Grouping has left the markers dealt by row already; a key that is an expression has them, one
    short record per deleted row, dealt again.
    """
    m = markers.select(F.concat("row_key", F.lit("")).alias("_m_row_key"), "_row_del_ts")
    return puts.join(m, puts["row_key"] == m["_m_row_key"], "left").drop("_m_row_key")


def _join_column_markers(puts: DataFrame, markers: DataFrame) -> DataFrame:
    """Left-join each put to its coordinate's latest column marker time.

    Null family or qualifier names are part of the coordinate (null-safe
    equality), as in every grouping by coordinate.
    """
    m = markers.select(*[F.col(c).alias(f"_m_{c}") for c in COORD], "_col_del_ts")
    cond = ((puts["row_key"] == m["_m_row_key"]) & puts["family"].eqNullSafe(m["_m_family"])
            & puts["qualifier"].eqNullSafe(m["_m_qualifier"]))
    return puts.join(m, cond, "left").drop(*[f"_m_{c}" for c in COORD])


def without_column_deletes(cells: DataFrame) -> DataFrame:
    """Puts not hidden by a column marker (row markers ignored)."""
    j = _join_column_markers(_puts(cells), _column_markers(cells))
    return j.where(F.col("_col_del_ts").isNull() | (F.col("ts") > F.col("_col_del_ts"))).drop("_col_del_ts")


def without_row_deletes(cells: DataFrame) -> DataFrame:
    """Puts not hidden by a row marker (column markers ignored)."""
    j = _join_row_markers(_puts(cells), _row_markers(cells))
    return j.where(F.col("_row_del_ts").isNull() | (F.col("ts") > F.col("_row_del_ts"))).drop("_row_del_ts")


def without_deleted(versions: DataFrame, cells: DataFrame) -> DataFrame:
    """The rows of ``versions`` that no marker of ``cells`` hides.

    A marker hides the oldest versions of a coordinate, so merging, ranking and picking the newest
    give the same answer before this join.  Callers do those first: they reduce a hot row
    in every task, before its rows meet here.
    """
    j = _join_row_markers(_join_column_markers(versions, _column_markers(cells)), _row_markers(cells))
    alive = ((F.col("_col_del_ts").isNull() | (F.col("ts") > F.col("_col_del_ts")))
             & (F.col("_row_del_ts").isNull() | (F.col("ts") > F.col("_row_del_ts"))))
    return j.where(alive).drop("_col_del_ts", "_row_del_ts")


def merge_equal_ts(puts: DataFrame) -> DataFrame:
    """One version per (coordinate, ts): the put with the largest seq."""
    present = [c for c in PAYLOAD if c in puts.columns]
    win = F.max(F.struct(*[F.col(c) for c in present])).alias("_w")
    return puts.groupBy(*COORD, "ts").agg(win).select(*COORD, "ts", *[F.col(f"_w.{c}").alias(c) for c in present])


def live_versions(cells: DataFrame) -> DataFrame:
    """Every live version of every coordinate."""
    return without_deleted(merge_equal_ts(_puts(cells)), cells)


def newest_versions(versions: DataFrame, n: int, rank: str = "version") -> DataFrame:
    """The ``n`` newest versions (largest ts) of each coordinate, numbered from 1."""
    return top_n(versions, COORD, [F.col("ts").desc()], n, rank, salt_col="ts")


def newest_live_versions(cells: DataFrame, n: int, rank: str = "version") -> DataFrame:
    """The ``n`` newest live versions of each coordinate, numbered from 1."""
    return without_deleted(newest_versions(merge_equal_ts(_puts(cells)), n, rank), cells)


def current_versions(cells: DataFrame) -> DataFrame:
    """The newest live version of each coordinate (a grouped max, skew-safe)."""
    present = [c for c in PAYLOAD if c in cells.columns]
    newest = F.max(F.struct(F.col("ts"), *[F.col(c) for c in present])).alias("_n")
    picked = _puts(cells).groupBy(*COORD).agg(newest)
    return without_deleted(picked.select(*COORD, *[F.col(f"_n.{c}").alias(c) for c in ["ts", *present]]), cells)


def raw_versions(cells: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` records per coordinate, markers and hidden puts included.

    Row markers (null family and qualifier) form their own coordinate.  Order
    is ts then seq, both descending.
    """
    return top_n(cells, COORD, [F.col("ts").desc(), F.col("seq").desc()], n, "rank", salt_col="seq")


def as_of(versions: DataFrame, at: int) -> DataFrame:
    """The version each coordinate had at time ``at`` (largest ts <= at)."""
    newest = F.max(F.struct(F.col("ts"), F.col("value"))).alias("_n")
    return (versions.where(F.col("ts") <= F.lit(at)).groupBy(*COORD).agg(newest)
            .select(*COORD, F.col("_n.ts").alias("ts"), F.col("_n.value").alias("value")))


def in_time_range(versions: DataFrame, start: int | None, end: int | None) -> DataFrame:
    """Versions with ``start <= ts < end``; either bound may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end))
    return versions.where(cond)


def select_columns(cells: DataFrame, families: list[str], columns: list[tuple[str, str]]) -> DataFrame:
    """Keep whole ``families`` and listed (family, qualifier) columns; exact names."""
    cond = F.col("family").isin(*families) if families else F.lit(False)
    for fam, qual in columns:
        cond = cond | ((F.col("family") == F.lit(fam)) & (F.col("qualifier") == F.lit(qual)))
    return cells.where(cond)


def page_columns(current: DataFrame, limit: int, offset: int) -> DataFrame:
    """Columns ``offset .. offset+limit-1`` of each row, in family then qualifier order.

    Only the first ``offset + limit`` columns of a row can be on the page, so
    this is a salted top-n per row: a row with very many qualifiers is ranked
    in pieces.  Nulls sort first.
    """
    order = [F.col("family").asc_nulls_first(), F.col("qualifier").asc_nulls_first()]
    ranked = top_n(current.withColumn("_col", column_name()), ["row_key"], order, offset + limit, "_rank",
                   salt_col="_col")
    out = ranked.withColumn("position", (F.col("_rank") - 1).cast("int")).drop("_rank", "_col")
    return out.where(F.col("position") >= offset)


def scan_rows(current: DataFrame, start: str | None, n: int, reverse: bool = False) -> DataFrame:
    """All current columns of the first ``n`` rows from ``start`` in key order.

    Forward, ``start`` is an inclusive lower bound; reversed, an inclusive upper
    bound; the result is sorted by key in the scan's direction.  The limit counts rows, not
    cells; ``n <= 0`` means all rows.
    """
    rows = current.select("row_key")
    if start is not None:
        rows = rows.where(F.col("row_key") <= start) if reverse else rows.where(F.col("row_key") >= start)
    rows = rows.distinct()
    if n > 0:
        order = F.col("row_key").desc() if reverse else F.col("row_key").asc()
        rows = rows.orderBy(order).limit(n)
    found = current.join(rows, "row_key", "left_semi")
    return found.orderBy(F.col("row_key").desc() if reverse else F.col("row_key").asc(), "family", "qualifier")


def count_rows(cells: DataFrame) -> DataFrame:
    """Number of rows with at least one live put."""
    return current_versions(cells.drop("value")).agg(F.count_distinct("row_key").alias("row_count"))


def column_name() -> Column:
    """'family:qualifier', a null part written as empty."""
    return F.concat(F.coalesce("family", F.lit("")), F.lit(":"), F.coalesce("qualifier", F.lit("")))


def row_maps(current: DataFrame) -> DataFrame:
    """One row per row_key: map of 'family:qualifier' to current value, and its size.

    The map is the output itself, so its size is the row's column count.
    """
    entry = F.struct(column_name().alias("k"), F.col("value").alias("v"))
    return (current.groupBy("row_key")
            .agg(F.map_from_entries(F.collect_list(entry)).alias("columns"))
            .withColumn("column_count", F.size("columns").cast("int")))


def get_rows(cells: DataFrame, keys: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current columns of each key in ``keys`` (a one-column table of row keys).

    Absent keys give no row.  ``columns`` optionally limits the map to
    'family:qualifier' names.  The key table is semi-joined (a broadcast when
    adaptive execution measures it small).
    """
    current = current_versions(cells).join(keys.select("row_key").distinct(), "row_key", "left_semi")
    if columns:
        current = current.where(column_name().isin(*columns))
    return row_maps(current).select("row_key", "columns")


def filter_cells(versions: DataFrame, predicate: Column) -> DataFrame:
    """Versions satisfying a cell predicate (prefixes, comparisons, timestamp lists)."""
    return versions.where(predicate)


def decode_values(current: DataFrame, converters: dict[str, object], default, max_length: int | None) -> DataFrame:
    """Decode each version's bytes with the converter of its 'family:qualifier'.

    ``converters`` maps column names to Column -> Column functions; other
    columns use ``default``.  Text longer than ``max_length`` characters keeps
    its first ``max_length``.
    """
    name = column_name()
    text = default(F.col("value")).cast("string")
    for column, conv in converters.items():
        text = F.when(name == F.lit(column), conv(F.col("value")).cast("string")).otherwise(text)
    if max_length is not None:
        text = F.substring(text, 1, max_length)
    return current.withColumn("text", text)


def filter_by_labels(versions: DataFrame, auths: list[str]) -> DataFrame:
    """Unlabelled versions, and those with an inner label list fully held in ``auths``."""
    held = F.array(*[F.lit(a) for a in auths]) if auths else F.array().cast("array<string>")
    satisfied = F.exists("visibility", lambda rule: F.forall(rule, lambda label: F.array_contains(held, label)))
    return versions.where(F.col("visibility").isNull() | satisfied)


def relabel(cells: DataFrame, predicate: Column, rule: list[list[str]]) -> DataFrame:
    """Set the label rule of every record ``predicate`` selects; others unchanged."""
    lit_rule = F.array(*[F.array(*[F.lit(x) for x in inner]) for inner in rule])
    return cells.withColumn("visibility", F.when(predicate, lit_rule).otherwise(F.col("visibility")))


def apply_retention(versions: DataFrame, policy: DataFrame, now_ms: int) -> DataFrame:
    """Compaction effect per family: at most ``max_versions``, expire by TTL, keep ``min_versions``.

    A version (rank 1 = newest) goes when its rank exceeds ``max_versions``, or
    when it is expired and its rank exceeds ``min_versions``.  Expired: the
    family TTL (s) or the cell's own TTL (ms) has run out at ``now_ms``.
    Families without a policy keep everything.  Only the first
    ``max_versions`` can survive, so ranking is a bounded top-n.
    """
    p = policy.select("family", "max_versions", "ttl_s", "min_versions")
    with_policy = versions.join(p, "family", "left")
    unmanaged = with_policy.where(F.col("max_versions").isNull())
    managed = top_n(with_policy.where(F.col("max_versions").isNotNull()), COORD, [F.col("ts").desc()],
                    F.col("max_versions"), "_rank", salt_col="ts")
    expired = ((F.col("ttl_s").isNotNull() & (F.col("ts") + F.col("ttl_s") * 1000 <= F.lit(now_ms)))
               | (F.col("ttl_ms").isNotNull() & (F.col("ts") + F.col("ttl_ms") <= F.lit(now_ms))))
    kept = managed.where(~expired | (F.col("_rank") <= F.col("min_versions"))).drop("_rank")
    cols = versions.columns
    return kept.select(*cols).unionByName(unmanaged.select(*cols))


def retained_versions(cells: DataFrame, policy: DataFrame, now_ms: int) -> DataFrame:
    """The live versions of ``cells`` that the policies keep.

    Deletes hide the oldest versions of a coordinate, so the policies choose first, and at most
    ``max_versions`` of a coordinate meet the delete markers.
    """
    return without_deleted(apply_retention(merge_equal_ts(_puts(cells)), policy, now_ms), cells)


def _base_puts(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Edited coordinates with their newest live put (seq and value), if any."""
    coords = edits.select(*COORD).distinct()
    current = current_versions(cells).select(*COORD, F.col("seq").alias("base_seq"), F.col("value").alias("base_value"))
    return coords.join(current, COORD, "left")


def _as_long(v: Column) -> Column:
    return F.when(F.octet_length(v) == 8, F.conv(F.hex(v), 16, -10).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def counter_increments(cells: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(applying increments with their base, one base row per incremented coordinate).

    The base is the newest live put read as an 8-byte big-endian number (0 when
    absent or of another length); an increment applies when written after it.
    """
    incr = edits.where(F.col("kind") == "incr").select(*COORD, "seq", F.coalesce("amount", F.lit(1)).alias("amount"))
    base = _base_puts(cells, incr).select(*COORD, "base_seq", _as_long(F.col("base_value")).alias("base"))
    j = incr.join(base, COORD, "left")
    return j.where(F.col("base_seq").isNull() | (F.col("seq") > F.col("base_seq"))), base


def counter_totals(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Counter value per coordinate with at least one increment (base + applying sum)."""
    applying, base = counter_increments(cells, edits)
    sums = applying.groupBy(*COORD).agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("_s"))
    return (base.join(sums, COORD, "left")
            .select(*COORD, (F.col("base") + F.coalesce("_s", F.lit(0))).cast("bigint").alias("total")))


def counter_steps(cells: DataFrame, edits: DataFrame, bucket: int = 1 << 20) -> DataFrame:
    """Counter value after each applying increment, in write order (bucketed prefix sum)."""
    inc, _ = counter_increments(cells, edits)
    stepped = running_before(inc, COORD, F.floor(F.col("seq") / F.lit(bucket)), ["seq"],
                             F.col("amount").cast("decimal(38,0)"), "sum", "_before")
    return stepped.select(*COORD, "seq", (F.col("base") + F.coalesce("_before", F.lit(0)) + F.col("amount"))
                          .cast("bigint").alias("value_after"))


def append_values(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Base text followed by the fragments appended after the base put, in seq order."""
    app = edits.where(F.col("kind") == "append").select(*COORD, "seq", "fragment")
    base = _base_puts(cells, app)
    j = app.join(base.select(*COORD, "base_seq"), COORD, "left")
    applying = j.where(F.col("base_seq").isNull() | (F.col("seq") > F.col("base_seq")))
    tails = (applying.groupBy(*COORD)
             .agg(F.expr("listagg(coalesce(fragment, ''), '') WITHIN GROUP (ORDER BY seq)").alias("_tail")))
    return (base.join(tails, COORD, "left")
            .select(*COORD, F.concat(F.coalesce(utf8_text(F.col("base_value")), F.lit("")),
                                     F.coalesce("_tail", F.lit(""))).alias("value")))


def put_rows(rows: DataFrame, key: str, family: str, columns: dict[str, Column], ts: int,
             seq: str = "seq") -> DataFrame:
    """Record keyed rows as cells of ``family``; at equal ts the largest seq wins.

    ``columns`` maps qualifier to a binary value expression; null values write
    nothing.
    """
    entries = F.array(*[F.struct(F.lit(q).alias("qualifier"), v.alias("value")) for q, v in columns.items()])
    cells = (rows.where(F.col(key).isNotNull())
             .select(F.col(key).cast("string").alias("row_key"), F.col(seq).alias("seq"), F.inline(entries))
             .where(F.col("value").isNotNull()))
    win = F.max(F.struct("seq", "value")).alias("_w")
    return (cells.groupBy("row_key", "qualifier").agg(win)
            .select("row_key", F.lit(family).alias("family"), "qualifier", F.lit(ts).cast("bigint").alias("ts"),
                    F.col("_w.value").alias("value"), F.col("_w.seq").alias("seq")))
