"""Cleaning the raw operation record: null markers, typed values and dates.

All of it is plain column expressions, so it stays inside whole-stage
codegen and is pushed through projections by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.functions.schema import RAW_BY_NAME, RAW_COLUMNS, TIMESTAMP_COLUMNS, DATE_COLUMNS

# Text that stands for a missing value, compared case-insensitively.
NULL_MARKERS = ("", "none", "nan", "nat")

# A whole number written with a zero fraction, as spreadsheets store numeric ids.
_WHOLE_NUMBER_WITH_ZERO_FRACTION = r"^-?[0-9]+\.0+$"
# A decimal number; a cast alone would also read Java's 7d and 3f.
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A date written as yyyy-MM-dd at the start of the text, not followed by a digit.
_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([^0-9]|$)"


def null_if_marker(c: Column) -> Column:
    """NULL for a null marker ('', none, nan, nat in any case), else the text."""
    return F.when(F.lower(c).isin(*NULL_MARKERS), F.lit(None).cast("string")).otherwise(c)


def _to_int(text: Column, kind: str) -> Column:
    direct = text.try_cast(kind)
    via_double = text.try_cast("double").try_cast(kind)
    return F.coalesce(direct, via_double)


def conform_cell(text: Column, kind: str, role: str) -> Column:
    """Typed value of one text cell, following the cell's role.

    Junk that cannot be read becomes NULL; ``bad_fields`` reports it.
    """
    if role == "attr":
        return text.cast("string")
    t = null_if_marker(text.cast("string"))
    if role == "key" and kind == "string":
        return F.when(
            t.rlike(_WHOLE_NUMBER_WITH_ZERO_FRACTION),
            F.regexp_replace(t, r"\.0+$", ""),
        ).otherwise(t)
    if role == "value":
        return t
    if kind in ("int", "bigint", "double"):
        t = F.when(t.rlike(_NUMBER), t)
    if kind in ("int", "bigint"):
        return _to_int(t, kind)
    if kind == "double":
        return t.try_cast("double")
    if kind == "boolean":
        return t.try_cast("boolean")
    if kind == "timestamp":
        return F.when(t.rlike(_DATE_PREFIX), t.try_cast("timestamp_ntz"))
    if kind == "string":
        return t
    raise ValueError(f"unknown kind {kind}")


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Turn null markers into NULL in every cell that is not a descriptive attribute."""
    return df.withColumns({
        c.name: null_if_marker(F.col(c.name).cast("string"))
        for c in RAW_COLUMNS
        if c.role != "attr" and c.name in df.columns
    })


def conform(df: DataFrame, with_dates: bool = True) -> DataFrame:
    """Type every raw cell present in ``df``; other columns pass through.

    Integers are read through double and truncated (``12.7`` is 12), junk is
    NULL, numeric ids lose a ``.0`` fraction and timestamps keep their
    wall-clock value whatever offset is written. With ``with_dates`` the
    four operation dates, read from the timestamp text, are added as
    arrival_date, departure_date, first_movement_date and last_movement_date.
    """
    dates = {}
    if with_dates:
        dates = {
            dst: event_date(F.col(src))
            for src, dst in zip(TIMESTAMP_COLUMNS, DATE_COLUMNS)
            if src in df.columns
        }
    typed = {
        name: conform_cell(F.col(name), RAW_BY_NAME[name].kind, RAW_BY_NAME[name].role)
        for name in df.columns
        if name in RAW_BY_NAME
    }
    return df.withColumns({**dates, **typed})


def bad_fields(text_df_columns: list[str]) -> Column:
    """Names of cells whose text is present but unreadable for its type.

    Timestamps are left out: an unreadable timestamp only loses its date.
    """
    checks = []
    for name in text_df_columns:
        c = RAW_BY_NAME.get(name)
        if c is None or c.role in ("attr", "value", "ts") or c.kind == "string":
            continue
        present = null_if_marker(F.col(name).cast("string")).isNotNull()
        typed = conform_cell(F.col(name), c.kind, c.role)
        checks.append(F.when(present & typed.isNull(), F.lit(name)))
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*checks))


def event_date(text: Column) -> Column:
    """Calendar date written at the start of a timestamp text, else NULL.

    ``2024-01-01T23:30:00-05:00`` gives 2024-01-01: the offset is ignored.
    Text without a full, valid yyyy-MM-dd prefix gives NULL.
    """
    t = null_if_marker(text.cast("string"))
    return F.when(t.rlike(_DATE_PREFIX), F.substring(t, 1, 10).try_cast("date"))


def parse_event_dates(df: DataFrame, key_cols: tuple[str, ...] = ("_seq",)) -> DataFrame:
    """The dates of the four operation timestamps of each text record."""
    return df.select(
        *key_cols,
        *[event_date(F.col(src)).alias(dst) for src, dst in zip(TIMESTAMP_COLUMNS, DATE_COLUMNS)],
    )
