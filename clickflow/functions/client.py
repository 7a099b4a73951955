"""Client attributes reported by the tracker, typed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.logline import CE, COL, FV, JE, LG, SCR, field


def _flag01(c: Column) -> Column:
    return F.when(c == "1", F.lit(1)).when(c == "0", F.lit(0)).cast("int")


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def profile_columns(line: Column) -> list[Column]:
    """Screen size, colour depth, language, Java and cookie flags, Flash version."""
    scr, col = field(line, SCR), field(line, COL)
    scr_ok = scr.rlike(r"\A[0-9]+x[0-9]+\z")
    col_ok = col.rlike(r"\A[0-9]+-bit\z")
    return [
        F.when(scr_ok, F.regexp_extract(scr, r"\A([0-9]+)x", 1).try_cast("int")).alias("screen_width"),
        F.when(scr_ok, F.regexp_extract(scr, r"x([0-9]+)\z", 1).try_cast("int")).alias("screen_height"),
        F.when(col_ok, F.regexp_extract(col, r"\A([0-9]+)", 1).try_cast("int")).alias("color_depth"),
        _blank_to_null(F.lower(field(line, LG))).alias("language"),
        _flag01(field(line, JE)).alias("java_enabled"),
        _flag01(field(line, CE)).alias("cookies_enabled"),
        _blank_to_null(field(line, FV)).alias("flash_version"),
    ]
