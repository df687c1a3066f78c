"""Merging the small files that frequent appends leave in the tables of a store.

Readers and writers go on meanwhile: the large files take the place of the small ones in
one commit, which only asks that those are still there, so rows appended in between stay.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from .store import Change, Part, State, Store

TARGET_SIZE = 128 << 20

REPORT = "table_name string, row_count bigint, files_before bigint, files_after bigint"


def _small(parts: Iterable[Part], target_size: int) -> dict[str | None, list[Part]]:
    """Parts whose files are on average less than half the target, by bucket."""
    found: dict[str | None, list[Part]] = {}
    for part in parts:
        if part.size < part.files * target_size / 2:
            found.setdefault(part.bucket, []).append(part)
    return found


def _merged(store: Store, name: str, schema: StructType, parts: list[Part], target_size: int) -> list[Part]:
    """The rows of ``parts`` in as few files as their size asks for.

    Rows take less space in large files, so the first result may call for fewer still."""
    files = sum(p.files for p in parts)
    while (wanted := max(1, math.ceil(sum(p.size for p in parts) / target_size))) < files:
        bucket = parts[0].bucket
        parts = [Part(p.path, bucket, p.files, p.size) for p in store.stage(name, store.read_parts(schema, parts).coalesce(wanted))]
        files = sum(p.files for p in parts)
        if files <= 1:
            break
    return parts


def compact(store: Store, name: str, target_size: int = TARGET_SIZE) -> tuple[int, int]:
    """Merge the small files of a table, bucket by bucket; returns its files before and after.

    No row changes, and a table without small files is left alone.  A stop leaves the table
    as it was.  If another job replaces the same files first, this one fails with a
    conflict and may be run again."""
    state = store.state()
    schema = StructType.fromJson(state.schemas[name])
    gone, came = [], []
    for parts in _small(state.parts[name], target_size).values():
        merged = _merged(store, name, schema, parts, target_size)
        if merged is not parts:
            gone += parts
            came += merged
    if gone:
        store.commit({name: Change(schema, came, gone)})
    before = sum(p.files for p in state.parts[name])
    return before, before - sum(p.files for p in gone) + sum(p.files for p in came)


def compact_tables(store: Store, names: Iterable[str], target_size: int = TARGET_SIZE) -> DataFrame:
    """Compact several tables and report their rows and files."""
    rows = []
    for name in names:
        before, after = compact(store, name, target_size)
        rows.append((name, store.read(name).count(), before, after))
    return store.spark.createDataFrame(rows, REPORT)


def files_read(store: Store, name: str, state: State | None = None) -> int:
    """Data files that a reader of the table reads."""
    return sum(p.files for p in (state or store.state()).parts.get(name, []))
