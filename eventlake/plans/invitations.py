"""Invitations over time, and the invitations that walk-ins probably belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import folded
from ..operators import anti_match_hot
from ..sources.lake import materialize
from . import sqltext as q
from .ingest import dedup_landed_rows
from .silver import clean_invitation_columns, silver_invitations_body

_DETAILS = ("name", "address", "gender")


def invitation_history(raw_invitations: DataFrame) -> DataFrame:
    """Every version of an invitation's details with the period it was valid.

    Sheet rows count once, from their first landing; rows without a code are left
    out.  Of rows of one code that landed together the last in the sheet counts.
    A row whose name, address or gender differs from the code's row before opens a
    new version; the last version is open-ended."""
    rows = clean_invitation_columns(dedup_landed_rows(raw_invitations), keep=("sheet_row", "landed_at"))
    in_order = Window.partitionBy("invitation_code").orderBy("landed_at", "sheet_row")
    rows = rows.where(F.col("invitation_code") != "").withColumn("_next", F.lead("landed_at").over(in_order))
    rows = rows.where(F.col("_next").isNull() | (F.col("_next") > F.col("landed_at")))

    details = F.struct(*_DETAILS)
    rows = rows.withColumn("_before", F.lag(details).over(in_order))
    opened = rows.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(details))
    valid_to = F.lead("landed_at").over(in_order)
    return opened.select(
        "invitation_code", F.col("landed_at").alias("valid_from"), valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"), "sheet_row", *_DETAILS,
    )


def match_walk_ins(raw_guests: DataFrame, raw_invitations: DataFrame) -> DataFrame:
    """The invitation each walk-in probably belongs to: one with the same code but
    for case and white space, else one with the same name and address ('none'
    when neither exists; the first in the sheet when several fit).

    Invitations are reduced to one row per code and per name before the joins, so a
    check-in never multiplies."""
    invitations = dedup_landed_rows(raw_invitations).select(
        "sheet_row", F.trim("kode_undangan").alias("invitation_code"),
        folded(F.col("kode_undangan")).alias("code"), folded(F.col("nama")).alias("name"), folded(F.col("alamat")).alias("address"),
    )
    guests = dedup_landed_rows(raw_guests).select(
        "sheet_row", F.trim("kode_undangan").alias("invitation_code"),
        folded(F.col("kode_undangan")).alias("_code"), folded(F.col("nama")).alias("_name"), folded(F.col("alamat")).alias("_address"),
    )
    # A blank code is no code, even where an invitation was entered without one.
    issued = invitations.where(F.col("invitation_code") != "")
    walk_ins = anti_match_hot(guests, issued, "invitation_code", "invitation_code").drop("invitation_code")

    first = F.min(F.struct("sheet_row", "invitation_code"))
    by_code = invitations.where(F.col("code").isNotNull()).groupBy("code").agg(first.alias("same_code"))
    named = F.col("name").isNotNull() & F.col("address").isNotNull()
    by_name = invitations.where(named).groupBy("name", "address").agg(first.alias("same_name"))
    # Check-ins without a code or a name match nothing.  A text of their own, which no
    # folded text equals, spreads them over all tasks.
    own = F.concat(F.lit("\t"), F.col("sheet_row").cast("string"))
    code = F.coalesce("_code", own)
    name = F.when(F.col("_address").isNull(), own).otherwise(F.coalesce("_name", own))
    walk_ins = walk_ins.select("sheet_row", code.alias("_code"), name.alias("_name"), F.coalesce("_address", F.lit("")).alias("_address"))
    found = walk_ins.join(by_code, F.col("_code") == F.col("code"), "left").join(
        by_name, (F.col("_name") == F.col("name")) & (F.col("_address") == F.col("address")), "left"
    )
    match = F.coalesce("same_code", "same_name")
    matched_by = F.when(F.col("same_code").isNotNull(), "code").when(F.col("same_name").isNotNull(), "name").otherwise("none")
    return found.select(
        "sheet_row", matched_by.alias("matched_by"), match["sheet_row"].alias("invitation_row"), match["invitation_code"].alias("invitation_code")
    )


def _halves(name: Column) -> Column:
    """Keys of which two names share one if a single change turns one into the other: the
    change leaves either the first or the last half of the shorter name as it is."""
    size = F.length(name)

    def keys(shorter: Column) -> Column:
        half = F.floor(shorter / 2).cast("int")
        return F.array(F.concat(shorter, F.lit("<"), F.left(name, half)), F.concat(shorter, F.lit(">"), F.right(name, shorter - half)))

    return F.concat(keys(size), F.when(size > 1, keys(size - 1)).otherwise(F.array().cast("array<string>")))


def double_invitations(raw_invitations: DataFrame) -> DataFrame:
    """People invited twice under different codes: invitations with the same address and
    the same name, or one that a single character tells apart, and their first partner.

    Invitations are reduced to one row per address and name, which keeps the first two
    codes: one of them differs from any given code, so a name that is invited a thousand
    times never meets itself a thousand times."""
    rows = dedup_landed_rows(raw_invitations).select(
        "sheet_row", F.trim("kode_undangan").alias("invitation_code"),
        folded(F.col("kode_undangan")).alias("code"), folded(F.col("nama")).alias("name"), folded(F.col("alamat")).alias("address"),
    ).dropna(subset=["code", "name", "address"])
    by_code = rows.groupBy("address", "name", "code").agg(F.min(F.struct("sheet_row", "invitation_code")).alias("first"))
    first = F.col("first")
    invited = F.struct(first["sheet_row"].alias("row"), first["invitation_code"].alias("shown"), F.col("code").alias("code"))
    ranked = by_code.withColumn("rank", F.row_number().over(Window.partitionBy("address", "name").orderBy(first["sheet_row"])))
    people = ranked.where("rank <= 2").groupBy("address", "name").agg(F.collect_list(invited).alias("codes"))
    people = materialize(people, "invited-people")

    half = F.explode(F.array_distinct(_halves(F.col("name")))).alias("half")
    left = people.select("address", "name", half)
    right = people.select("address", F.col("name").alias("other"), half, "codes")
    near = left.join(right, ["address", "half"]).where((F.col("name") != F.col("other")) & (F.levenshtein("name", "other", 1) == 1))
    near = near.select("address", "name", F.explode("codes").alias("partner"), F.lit(False).alias("same_name"))
    same = people.select("address", "name", F.explode("codes").alias("partner"), F.lit(True).alias("same_name"))
    # Of all partners again the first two codes are enough.
    partners = near.unionByName(same).groupBy("address", "name", "partner").agg(F.max("same_name").alias("same_name"))
    by_partner_code = partners.groupBy("address", "name", F.col("partner.code").alias("their_code")).agg(F.min(F.struct("partner", "same_name")).alias("one"))
    order = Window.partitionBy("address", "name").orderBy(F.col("one.partner.row"))
    firsts = by_partner_code.withColumn("rank", F.row_number().over(order)).where("rank <= 2").groupBy("address", "name").agg(F.array_sort(F.collect_list("one")).alias("partners"))
    found = rows.join(firsts, ["address", "name"]).withColumn("one", F.get(F.filter("partners", lambda one: one["partner"]["code"] != F.col("code")), F.lit(0)))
    return found.where(F.col("one.partner.row") < F.col("sheet_row")).select(
        "sheet_row", "invitation_code", F.col("one.partner.row").alias("earlier_row"), F.col("one.partner.shown").alias("earlier_code"), "one.same_name")


# ---------------------------------------------------------------- reference SQL


INVITATION_HISTORY_SQL = f"""
WITH i AS (SELECT * FROM ({silver_invitations_body(source=q.first_landing('invitation_list'), keep='sheet_row, landed_at, ')})
           WHERE invitation_code <> ''
           QUALIFY row_number() OVER (PARTITION BY invitation_code, landed_at ORDER BY sheet_row DESC) = 1),
n AS (SELECT *, row_number() OVER (PARTITION BY invitation_code ORDER BY landed_at) AS k FROM i),
v AS (SELECT b.* FROM n b LEFT JOIN n a ON a.invitation_code = b.invitation_code AND a.k = b.k - 1
      WHERE a.k IS NULL OR a.name IS DISTINCT FROM b.name OR a.address IS DISTINCT FROM b.address OR a.gender IS DISTINCT FROM b.gender)
SELECT invitation_code, landed_at AS valid_from,
  lead(landed_at) OVER w AS valid_to, lead(landed_at) OVER w IS NULL AS is_current, sheet_row, name, address, gender
FROM v WINDOW w AS (PARTITION BY invitation_code ORDER BY landed_at)
"""


_FOLDED_SQL = f"""sheet_row, {q.trim('kode_undangan')} AS invitation_code, {q.folded('kode_undangan')} AS code,
  {q.folded('nama')} AS name, {q.folded('alamat')} AS address"""

MATCH_WALK_INS_SQL = f"""
WITH i AS (SELECT {_FOLDED_SQL} FROM {q.first_landing('invitation_list')}),
g AS (SELECT {_FOLDED_SQL} FROM {q.first_landing('guest_checkins')}),
w AS (SELECT * FROM g WHERE COALESCE(invitation_code, '') = ''
        OR invitation_code NOT IN (SELECT invitation_code FROM i WHERE invitation_code IS NOT NULL)),
m AS (SELECT w.sheet_row, (SELECT min(i.sheet_row) FROM i WHERE i.code = w.code) AS same_code,
        (SELECT min(i.sheet_row) FROM i WHERE i.name = w.name AND i.address = w.address) AS same_name FROM w)
SELECT m.sheet_row, CASE WHEN same_code IS NOT NULL THEN 'code' WHEN same_name IS NOT NULL THEN 'name' ELSE 'none' END AS matched_by,
  COALESCE(same_code, same_name) AS invitation_row, i.invitation_code
FROM m LEFT JOIN i ON i.sheet_row = COALESCE(same_code, same_name)
"""

DOUBLE_INVITATIONS_SQL = f"""
WITH i AS (SELECT {_FOLDED_SQL} FROM {q.first_landing('invitation_list')})
SELECT b.sheet_row, b.invitation_code, a.sheet_row AS earlier_row, a.invitation_code AS earlier_code, a.name = b.name AS same_name
FROM i a JOIN i b ON a.address = b.address AND a.code <> b.code AND a.sheet_row < b.sheet_row
  AND (a.name = b.name OR (abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) = 1))
QUALIFY row_number() OVER (PARTITION BY b.sheet_row ORDER BY a.sheet_row) = 1
"""
