"""Projections, filters, generators and audit stamps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, order and rename: ``{output_name: source column or expression}``."""
    return df.select(
        *[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in mapping.items()]
    )


def flatten_struct(df: DataFrame, col: str, keep: Iterable[str] = ()) -> DataFrame:
    """Lift the fields of struct ``col`` to top-level columns.

    A NULL struct gives NULL in every lifted field."""
    return df.select(*keep, f"{col}.*")


def filter_not_null(df: DataFrame, col: str | Column) -> DataFrame:
    c = F.col(col) if isinstance(col, str) else col
    return df.where(c.isNotNull())


def filter_equals(df: DataFrame, col: str | Column, value) -> DataFrame:
    """Exact, case-sensitive match."""
    c = F.col(col) if isinstance(col, str) else col
    return df.where(c == F.lit(value))


def filter_contains(df: DataFrame, col: str | Column, text: str) -> DataFrame:
    """Case-insensitive substring match."""
    c = F.col(col) if isinstance(col, str) else col
    return df.where(F.lower(c).contains(text.lower()))


def as_timestamp(value) -> Column:
    """A run time given as text, datetime or Column, as a zone-less timestamp; None is
    NULL, the run time of inputs in which nothing has landed."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def audit_columns(df: DataFrame, names: Iterable[str], as_of) -> DataFrame:
    """Stamp every row with the run time in each of ``names``.

    ``as_of`` is a parameter rather than ``now()`` so reruns are reproducible.
    """
    stamp = as_timestamp(as_of)
    return df.select("*", *[stamp.alias(n) for n in names])


def explode_nested(
    df: DataFrame,
    levels: Iterable[tuple[str, str]],
    keep: Iterable[str] = (),
    with_position: bool = False,
) -> DataFrame:
    """Unnest arrays level by level: ``levels`` lists (array expression, name)
    pairs, each array read from the previous level's element.  Parent columns
    in ``keep`` repeat on every row.  A NULL or empty array contributes no
    rows for itself only (an inner explode); a NULL element is kept as a row.
    With ``with_position`` each level also yields ``<name>_pos``.
    """
    carried = list(keep)
    out = df
    for array, name in levels:
        if with_position:
            out = out.select(*carried, F.posexplode(array).alias(f"{name}_pos", name))
            carried = carried + [f"{name}_pos"]
        else:
            out = out.select(*carried, F.explode(array).alias(name))
        carried = carried + [name]
    return out


def forecast_slots(
    documents: DataFrame,
    keep: Iterable[str] = (),
    with_position: bool = False,
) -> DataFrame:
    """Unnest ``data[].cuaca[][]``: one row per time slot of each document.

    Parent columns in ``keep`` and the ``lokasi`` struct are repeated on every
    slot.  A NULL or empty ``data``, ``cuaca`` or day list contributes no rows
    for itself only; a NULL slot gives one row whose slot fields are NULL.
    With ``with_position`` the row carries ``slot_order``, a struct that sorts
    slots in document order.
    """
    keep = [*keep, "lokasi"]
    levels = [("data", "element"), ("element.cuaca", "day"), ("day", "slot")]
    slots = explode_nested(documents, levels, keep, with_position)
    cols = [*keep, "slot"]
    if with_position:
        cols.append(F.struct("element_pos", "day_pos", "slot_pos").alias("slot_order"))
    return slots.select(*cols)
