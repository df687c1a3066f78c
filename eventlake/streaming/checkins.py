"""Structured Streaming jobs over landed sheet records.

Each job reads the folder the ingest appends record files to, keeps its
progress (and any state) in ``checkpoint_dir``, and updates a stored result
after every micro-batch.  ``trigger`` defaults to ``availableNow``: process
everything landed so far in one or more batches, then stop; pass
``{"processingTime": "1 minute"}`` to keep the job running.  A stopped or
failed job restarts from its checkpoint without counting a record twice or
missing one.  No watermark is set anywhere: a record may land any time after
the arrival it describes and is never dropped as late.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from ..operators import as_timestamp
from ..plans.gold import fact_gifts, fact_hourly_arrivals
from ..plans.silver import clean_guest_columns, clean_invitation_columns
from ..schemas import LANDED_GUEST_RECORD, LANDED_INVITATION_RECORD
from ..sources.store import Change, Store

AVAILABLE_NOW = {"availableNow": True}


def read_landed(
    spark: SparkSession, landed_dir: str, schema: StructType, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the record files landed in ``landed_dir``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landed_dir)


def _run(df: DataFrame, mode: str, write_batch, checkpoint_dir: str, trigger: dict | None, name: str):
    query = (
        df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW))
        .queryName(name)
        .start()
    )
    if (trigger or AVAILABLE_NOW) == AVAILABLE_NOW:
        query.awaitTermination()
    return query


def _replace_result(result_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    return write


def stream_hourly_arrivals(
    spark: SparkSession, landed_dir: str, result_dir: str, checkpoint_dir: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, fmt: str = "parquet",
):
    """Arrivals per date and hour, kept current from the check-in stream.

    A streaming aggregation whose state (one entry per date and hour) lives
    in the checkpoint; after each batch the whole, small result replaces the
    stored table."""
    guests = clean_guest_columns(read_landed(spark, landed_dir, LANDED_GUEST_RECORD, fmt, max_files_per_trigger))
    hourly = fact_hourly_arrivals(guests)
    return _run(hourly, "complete", _replace_result(result_dir), checkpoint_dir, trigger, "stream_hourly_arrivals")


def stream_gift_totals(
    spark: SparkSession, landed_dir: str, sides: DataFrame, result_dir: str, checkpoint_dir: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, fmt: str = "parquet",
):
    """Daily gift totals per family side, kept current from the check-in
    stream (stream-static join with the side labels, then a streaming
    aggregation per day)."""
    guests = clean_guest_columns(read_landed(spark, landed_dir, LANDED_GUEST_RECORD, fmt, max_files_per_trigger))
    gifts = fact_gifts(guests, sides)
    return _run(gifts, "complete", _replace_result(result_dir), checkpoint_dir, trigger, "stream_gift_totals")


#: Batches whose counts are kept apart before the stored counts are added up again.
BATCHES_APART = 32
COUNTS = ("joined", "invited", "attended", "absent", "walk_ins")
_CODE_KEYS = ("code", "invitation", "day")


def _code_counts(rows: DataFrame) -> DataFrame:
    """Records and known guests of each code, for its invitations and for each arrival day."""
    return rows.groupBy(*_CODE_KEYS).agg(F.sum("records").alias("records"), F.sum("guests").alias("guests"))


def _day_totals(counts: DataFrame) -> DataFrame:
    """What each row of code counts gives its day, if its code has so many ``invitations`` and
    ``checkins`` in all, times ``sign``.  Invitees without an arrival day count on the run
    date: they wait."""
    no_code, invitation, zero = F.col("code").isNull(), F.col("invitation"), F.lit(0)
    met = ~no_code & (F.col("invitations") > 0)
    pairs = F.col("sign") * F.when(met & ~invitation, F.col("invitations")).otherwise(1)
    used = invitation & ~no_code & (F.col("checkins") > 0)
    rows = counts.withColumn("joined", F.when(used, zero).otherwise(F.col("records") * pairs))
    joined = F.col("joined")
    return rows.select(
        F.col("day").alias("date_key"), (invitation | (met & F.col("day").isNull())).alias("waiting"), "joined",
        F.when(met, joined).otherwise(zero).alias("invited"), (F.col("guests") * pairs).alias("attended"),
        F.when(invitation | no_code, joined).otherwise(zero).alias("absent"), F.when(met, zero).otherwise(joined).alias("walk_ins"))


def attendance_changes(stored: DataFrame | None, came: DataFrame) -> DataFrame:
    """By how much new code counts change the attendance of each day, given the ``stored`` ones.

    Only the stored counts of codes that came again take part."""
    rows = came.select("*", F.lit(True).alias("new"))
    if stored is not None:
        codes = came.select(F.col("code").alias("again")).distinct()
        rows = rows.unionByName(stored.join(codes, F.col("code").eqNullSafe(F.col("again")), "left_semi").select("*", F.lit(False).alias("new")))
    earlier = {f"{c}_before": F.coalesce(F.sum(F.when(~F.col("new"), F.col(c))), F.lit(0)) for c in ("records", "guests")}
    rows = rows.repartition("code").groupBy(*_CODE_KEYS).agg(
        F.sum("records").alias("records"), F.sum("guests").alias("guests"), *[total.alias(name) for name, total in earlier.items()])
    of_code = Window.partitionBy("code")

    def total(records: str, invitation: bool) -> Column:
        return F.sum(F.when(F.col("invitation") == invitation, F.col(records)).otherwise(0)).over(of_code)

    rows = rows.withColumns({f"{kind}{when}": total(f"records{when}", kind == "invitations") for kind in ("invitations", "checkins") for when in ("", "_before")})
    sides = [F.struct(F.lit(sign).alias("sign"), *[F.col(f"{c}{when}").alias(c) for c in ("records", "guests", "invitations", "checkins")])
             for sign, when in ((1, ""), (-1, "_before"))]
    return _day_totals(rows.select(*_CODE_KEYS, F.inline(F.array(*sides))))


def stream_attendance(
    spark: SparkSession, invitations_dir: str, guests_dir: str, as_of, result_dir: str, checkpoint_dir: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, fmt: str = "parquet",
):
    """Daily attendance kept current while both sheets keep landing.

    Stored tables beside the checkpoint hold, for each invitation code, its invitations and
    its check-ins per day, and the totals of each day.  A batch adds the counts of its codes
    and changes the days of these codes only, down as well as up: an absent invitee stops
    being absent when the check-in lands.  Both tables switch together with the number of
    the batch, so a batch that is repeated after a stop changes nothing."""
    inv = clean_invitation_columns(read_landed(spark, invitations_dir, LANDED_INVITATION_RECORD, fmt, max_files_per_trigger))
    chk = clean_guest_columns(read_landed(spark, guests_dir, LANDED_GUEST_RECORD, fmt, max_files_per_trigger))
    code, one = F.col("invitation_code").alias("code"), F.lit(1).cast("long").alias("records")
    inv_rows = inv.select(code, F.lit(True).alias("invitation"), F.lit(None).cast("date").alias("day"), one, F.lit(0).cast("long").alias("guests"))
    chk_rows = chk.select(code, F.lit(False).alias("invitation"), F.to_date("arrived_at").alias("day"), one, F.col("guest_code").isNotNull().cast("long").alias("guests"))
    store = Store(spark, f"{checkpoint_dir.rstrip('/')}/days")
    run_date = F.to_date(as_timestamp(as_of))

    def write(batch: DataFrame, epoch_id: int) -> None:
        state = store.state()
        done = state.positions.get("attendance")
        if done is None or done["batch"] < epoch_id:
            came = _code_counts(batch)
            codes = Change(came.schema, store.stage("codes", came))
            came, stored = store.read_parts(came.schema, codes.came), store.read("codes", state)
            days, before = attendance_changes(stored, came), store.read("days", state)
            days = days if before is None else days.unionByName(before)
            days = days.groupBy("date_key", "waiting").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS]).where("joined > 0")
            if len(state.parts.get("codes", [])) >= BATCHES_APART:
                codes = store.replaced("codes", _code_counts(stored.unionByName(came)), state)
            store.commit({"codes": codes, "days": store.replaced("days", days, state)}, {"attendance": (done, {"batch": epoch_id})})
        dated = store.read("days").withColumn("date_key", F.when(F.col("waiting"), run_date).otherwise(F.col("date_key")))
        dated.groupBy("date_key").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS[1:]]).write.mode("overwrite").parquet(result_dir)

    return _run(inv_rows.unionByName(chk_rows), "append", write, checkpoint_dir, trigger, "stream_attendance")


#: Sheet rows whose marks share one entry of the state, one bit each.
SEEN_ROWS = 4096


def _first_landings(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The earliest copy of each sheet row of a range that no earlier batch brought."""
    seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)).astype(bool) if state.exists else np.zeros(SEEN_ROWS, bool)
    first = None
    for rows in batches:
        rows = rows[~seen[rows["place"].to_numpy()]]
        rows = rows if first is None else pd.concat([first, rows])
        first = rows.sort_values("landed_at", kind="stable").drop_duplicates("place")
    seen[first["place"].to_numpy()] = True
    state.update((np.packbits(seen).tobytes(),))
    yield first.drop(columns=["place", "range"])


def stream_dedup_checkins(
    spark: SparkSession, landed_dir: str, out_dir: str, checkpoint_dir: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, fmt: str = "parquet",
):
    """Emit each sheet row once, as its first landed copy, dropping replays
    however late they land.

    The state marks the sheet rows emitted so far, one bit each, in ranges of rows.  A
    batch reads and updates the ranges that it brings and never the rows emitted before.
    The Parquet sink records every batch it has stored, so a restart neither repeats nor
    loses a row.  Nothing else may write into ``out_dir``; read it with
    :func:`read_deduplicated` or any Spark reader, which follow that record."""
    stream = read_landed(spark, landed_dir, LANDED_GUEST_RECORD, fmt, max_files_per_trigger)
    place = F.coalesce(F.pmod("sheet_row", F.lit(SEEN_ROWS)), F.lit(0)).cast("int")
    ranged = stream.withColumns({"range": F.floor(F.col("sheet_row") / SEEN_ROWS), "place": place})
    first = ranged.groupBy("range").applyInPandasWithState(_first_landings, LANDED_GUEST_RECORD, "seen binary", "append", GroupStateTimeout.NoTimeout)
    query = (
        first.writeStream.format("parquet").outputMode("append").option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or AVAILABLE_NOW)).queryName("stream_dedup_checkins").start()
    )
    if (trigger or AVAILABLE_NOW) == AVAILABLE_NOW:
        query.awaitTermination()
    return query


def read_deduplicated(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(LANDED_GUEST_RECORD).parquet(out_dir)
