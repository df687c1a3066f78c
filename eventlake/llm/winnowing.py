"""Document fingerprints by winnowing, in built-in Spark functions only.

Every run of ``gram`` words gets a hash; of each window of ``window`` successive
hashes the smallest is selected, the rightmost on ties.  Two texts that share
``gram + window - 1`` words in a row then share a fingerprint, whose position is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import SPACE_CLASS, materialize

#: Bits of a word position within a packed fingerprint; the hash fills the rest.
POSITION_BITS = 26
_LAST = (1 << POSITION_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def packed_fingerprints(text: Column, gram: int = 5, window: int = 16) -> Column:
    """Selected fingerprints of a text as ascending bigints: hash, then position.

    A text of fewer than ``gram`` words has one hash, all its words; one with fewer
    hashes than a window gives their minimum; one without words none.  Positions after
    the 67 millionth word are given as that one."""
    found = F.filter(F.split(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), f"{SPACE_CLASS}+"), lambda w: w != "")

    def pack(value: Column, at: Column) -> Column:
        return F.shiftleft(F.shiftrightunsigned(value, POSITION_BITS + 1), POSITION_BITS).bitwiseOR(F.greatest(_LAST - at.cast("bigint"), F.lit(0)))

    def rolled(words: Column) -> Column:
        # Words are hashed once; each run of them then only combines hashes.
        count = F.greatest(F.size(words) - (gram - 1), F.lit(1))
        return F.transform(F.slice(words, 1, count), lambda w, i: pack(F.xxhash64(w, *(F.get(words, i + k) for k in range(1, gram))), i))

    def overlaid(step: int) -> Callable[[Column], Column]:
        return lambda minima: F.zip_with(minima, F.slice(minima, step + 1, F.size(minima)), lambda a, b: F.least(a, b))

    def least(values: Column) -> Column:
        # Minima over 2, 4, 8 ... values, then over the window from two that overlap.
        width, out = 1, values
        while width < window:
            step = min(width, window - width)
            out = _let(out, overlaid(step))
            width += step
        return F.slice(out, 1, F.greatest(F.size(values) - (window - 1), F.lit(1)))

    selected = _let(F.transform(found, lambda word: F.xxhash64(word)), lambda words: _let(rolled(words), lambda values: F.array_sort(F.array_distinct(least(values)))))
    return F.when(F.size(found) > 0, selected).otherwise(F.array().cast("array<bigint>"))


def fingerprints(packed: Column) -> Column:
    """Packed fingerprints as ``array<struct<hash, position>>``."""
    return F.transform(packed, lambda v: F.struct(F.shiftright(v, POSITION_BITS).alias("hash"), (_LAST - v.bitwiseAND(_LAST)).cast("int").alias("position")))


def hashes(packed: Column) -> Column:
    return F.array_distinct(F.transform(packed, lambda v: F.shiftright(v, POSITION_BITS)))


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two sets of fingerprint hashes; 1 when both are empty."""
    both = F.size(F.array_intersect(left, right))
    union = F.size(left) + F.size(right) - both
    return F.when(union == 0, F.lit(1.0)).otherwise(both / union)


def as_text(packed: Column) -> Column:
    """Fingerprints as text: ``hash@position`` in hexadecimal and decimal, by a space."""
    return F.array_join(F.transform(packed, lambda v: F.concat(F.lower(F.hex(F.shiftright(v, POSITION_BITS))), F.lit("@"), (_LAST - v.bitwiseAND(_LAST)).cast("string"))), " ")


def successors(ids: DataFrame) -> DataFrame:
    """``(id, next_id)`` for distinct ids in ascending order; the last is followed by the first.

    Ids are ordered within the ranges that Spark cuts them into, as many as their number
    asks for; only one id per range is ordered on its own."""
    ids = materialize(ids.select("id").where("id is not null").distinct(), "distinct-ids")
    ranged = materialize(ids.repartitionByRange("id").withColumn("part", F.spark_partition_id()), "ranged-ids")
    heads = ranged.groupBy("part").agg(F.min("id").alias("head"))
    heads = heads.selectExpr("part", "coalesce(lead(head) over (order by part), min(head) over ()) as after")
    linked = ranged.selectExpr("part", "id", "lead(id) over (partition by part order by id) as next_id")
    return linked.join(F.broadcast(heads), "part").select("id", F.coalesce("next_id", "after").alias("next_id"))


def with_next_tail(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", about_next: Callable[[Column], Column] = F.length) -> DataFrame:
    """``(id, text, edited, next_value)``: each text, and the text with its last quarter
    (rounded down) replaced by as many first characters of the next document.
    ``next_value`` is ``about_next`` of the next document's text.

    The next document is the one with the next greater id, after the last the
    first; of rows that repeat an id, the one with the greatest beginning.  A NULL
    id has no next document: its text loses the quarter.  Both joins meet the
    texts by id in the same way, so that they are shuffled once."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sizes = materialize(texts.select("id", F.floor(F.length("text") / 4).cast("int").alias("quarter")), "text-quarters")
    after = successors(sizes)
    needs = sizes.groupBy("id").agg(F.max("quarter").alias("need")).join(after, "id").select(F.col("next_id").alias("lender"), F.col("id").alias("borrower"), "need")
    needs = materialize(needs, "lent-quarters")
    met = texts.join(needs, texts["id"].eqNullSafe(needs["lender"]))
    lent = met.groupBy("borrower").agg(F.max(F.struct(F.expr("left(text, need)").alias("text"), about_next(F.col("text")).alias("value"))).alias("lent"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 4) as int))"), F.coalesce(F.left(F.col("lent")["text"], quarter), F.lit("")))
    return texts.join(lent, texts["id"].eqNullSafe(lent["borrower"]), "left").select("id", "text", edited.alias("edited"), F.col("lent")["value"].alias("next_value"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = 5, window: int = 16) -> DataFrame:
    """Fingerprint every text, the same text with a new last quarter, and compare.

    Returns ``(id, n_chars, edited_sha256, packed, edited_packed, near_edited,
    near_next)``, one row per row.  ``near_next`` compares with the next document's
    fingerprints (NULL id: with none).  NULL text counts as empty."""
    changed = with_next_tail(docs, id_col, text_col, lambda text: hashes(packed_fingerprints(text, gram, window)))
    printed = changed.select("id", F.length("text").cast("bigint").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                             packed_fingerprints(F.col("text"), gram, window).alias("packed"), packed_fingerprints(F.col("edited"), gram, window).alias("edited_packed"), "next_value")
    own, none = hashes(F.col("packed")), F.array().cast("array<bigint>")
    return printed.select("id", "n_chars", "edited_sha256", "packed", "edited_packed", likeness(own, hashes(F.col("edited_packed"))).alias("near_edited"),
                          likeness(own, F.coalesce("next_value", none)).alias("near_next"))
