"""Intermediate folders can be removed, and no other folder with them."""

from __future__ import annotations

from eventlake.sources import lake


def test_only_own_folders_are_removed(spark, scratch, monkeypatch):
    monkeypatch.setattr(lake, "_scratch", [])
    other = f"{scratch}/other"
    spark.range(3).write.parquet(other)
    kept = lake.materialize(spark.range(5), "numbers")
    lake.scratch_folder(spark, "never-written")
    result = f"{scratch}/result"
    kept.write.parquet(result)
    assert lake.remove_scratch(spark) == 1 and lake.remove_scratch(spark) == 0
    assert spark.read.parquet(result).count() == 5 and spark.read.parquet(other).count() == 3
