"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..sources.lake import materialize

__all__ = ["SPACE_CHARS", "SPACE_CLASS", "fold", "keep_rows", "keyed_texts", "materialize", "same_row", "with_columns"]

#: ASCII white space, as a regular-expression class and as characters.
SPACE_CLASS = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text_key, text)`` with NULL text as empty.

    ``text_key`` hashes the text, so rows that repeat an id with another text
    stay apart.  All other input columns are left behind."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``(id, text_key)``; a NULL id equals a NULL id."""
    return left["id"].eqNullSafe(right["id"]) & (left["text_key"] == right["text_key"])


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_key: Callable[[Column], Column], text_col: str) -> DataFrame:
    """The rows of ``docs`` that ``kept`` (``id``, ``key``; distinct) names, one for each.

    ``text_key`` gives the key of a text.  All columns of ``docs`` stay as they are."""
    kept = kept.select(F.col("id").alias("kept_id"), F.col("key").alias("kept_key"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    found = rows.join(kept, F.col("row")[id_col].eqNullSafe(F.col("kept_id"))).where(text_key(F.col("row")[text_col]) == F.col("kept_key"))
    # Only an id that occurs more than once can bring the same row twice.
    many = materialize(docs.groupBy(F.col(id_col).alias("many_id")).count().where("count > 1").select("many_id"), "repeated-ids")
    match = F.col("kept_id").eqNullSafe(F.col("many_id"))
    single = found.join(many, match, "left_anti").select("row.*")
    return single.unionByName(found.join(many, match, "left_semi").dropDuplicates(["kept_id", "kept_key"]).select("row.*"))


def fold(id_col: Column, parts: int) -> Column:
    """Stable fold of a row: CRC-32 of the id written as text, modulo ``parts``
    (a NULL id falls in fold 0)."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % parts, F.lit(0))


def with_columns(docs: DataFrame, added: dict[str, str]) -> StructType:
    """Schema of ``docs`` with further nullable columns."""
    return StructType([*docs.schema.fields, *(StructField(n, StructType.fromDDL(f"x {kind}")["x"].dataType) for n, kind in added.items())])
