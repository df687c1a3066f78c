"""Silver layer: cleaned and typed records.

Guest and invitation rows are cleaned one for one (no filter, no merge).
Forecast rows are split into readings and places and de-duplicated; the
run-time stamps are added after ``distinct`` so they do not widen the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    lenient_double,
    lenient_int,
    normalize_text,
    parse_dayfirst_timestamp,
    parse_iso_timestamp,
    parse_local_timestamp,
    surrogate_key,
    title_case,
    title_case_words,
    trim_text,
)
from ..operators import audit_columns, distinct_rows, flatten_struct
from ..schemas import SLOT_FIELDS
from . import sqltext as q
from .bronze import BRONZE_FORECAST_SQL, FORECAST_SLOTS_SQL

def clean_guest_columns(bronze: DataFrame, title=title_case, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed guest columns; ``title`` chooses the name/address capitalisation."""
    return bronze.select(
        *keep,
        trim_text(F.col("kode_undangan")).alias("invitation_code"),
        trim_text(F.col("kode_tamu")).alias("guest_code"),
        parse_dayfirst_timestamp(F.col("created_at")).alias("arrived_at"),
        title(F.col("nama")).alias("name"),
        title(F.col("alamat")).alias("address"),
        lenient_int(F.col("nominal")).alias("amount"),
        trim_text(F.col("pihak")).alias("side"),
    )


def clean_invitation_columns(bronze: DataFrame, title=title_case, keep: tuple[str, ...] = ()) -> DataFrame:
    return bronze.select(
        *keep,
        trim_text(F.col("kode_undangan")).alias("invitation_code"),
        title(F.col("nama")).alias("name"),
        title(F.col("alamat")).alias("address"),
        trim_text(F.col("jenis_kelamin")).alias("gender"),
    )


def silver_guests(bronze: DataFrame, as_of) -> DataFrame:
    """Every check-in cleaned: trimmed codes and side, title-cased name and
    address, arrival time read as dd/MM/yyyy H:mm:ss, gift amount as int."""
    return audit_columns(clean_guest_columns(bronze), ["updated_at"], as_of)


def silver_invitations(bronze: DataFrame, as_of) -> DataFrame:
    """Every invitation cleaned and stamped with the run time."""
    return audit_columns(clean_invitation_columns(bronze), ["created_at", "updated_at"], as_of)


def clean_guests_words(bronze: DataFrame) -> DataFrame:
    """As ``silver_guests`` but capitalised at every word boundary, no stamp."""
    return clean_guest_columns(bronze, title=title_case_words)


def clean_invitations_words(bronze: DataFrame) -> DataFrame:
    """As ``silver_invitations`` but capitalised at every word boundary."""
    return clean_invitation_columns(bronze, title=title_case_words)


def weather_readings(slots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight typed reading columns of bronze forecast slot rows."""
    return slots.select(
        *keep,
        surrogate_key(F.col("local_datetime"), F.col("weather_desc")).alias("weather_id"),
        parse_iso_timestamp(F.col("datetime")).alias("datetime"),
        parse_local_timestamp(F.col("local_datetime")).alias("local_datetime"),
        lenient_int(F.col("t")).alias("temperature"),
        F.col("weather_desc"),
        lenient_int(F.col("hu")).alias("humidity"),
        lenient_double(F.col("ws")).alias("wind_speed"),
        lenient_double(F.col("tp")).alias("precipitation"),
    )


def place_columns(slots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight normalised place columns of bronze forecast slot rows."""
    return slots.select(
        *keep,
        surrogate_key(F.col("provinsi"), F.col("kotkab")).alias("location_id"),
        normalize_text(F.col("provinsi")).alias("province"),
        normalize_text(F.col("kotkab")).alias("regency"),
        normalize_text(F.col("kecamatan")).alias("district"),
        normalize_text(F.col("desa")).alias("village"),
        trim_text(F.col("lon")).alias("longitude"),
        trim_text(F.col("lat")).alias("latitude"),
        trim_text(F.col("timezone")).alias("timezone"),
    )


def silver_weather(bronze: DataFrame, as_of) -> DataFrame:
    """Distinct typed readings, keyed by raw local time + condition.

    No location is kept, so identical readings of different villages merge
    and revised readings of one slot stay apart, sharing a ``weather_id``.
    Most documents repeat an earlier one, so the raw slot text is
    de-duplicated first (map-side) and only distinct slots are typed; typing
    can still map two raw texts to one reading, hence the second distinct."""
    raw_slots = distinct_rows(bronze, SLOT_FIELDS)
    return audit_columns(distinct_rows(weather_readings(raw_slots)), ["created_at", "updated_at"], as_of)


def silver_locations(bronze: DataFrame, as_of) -> DataFrame:
    """Distinct normalised places, keyed by raw province + regency (so all
    villages of a regency share a ``location_id``)."""
    return audit_columns(distinct_rows(place_columns(bronze)), ["created_at", "updated_at"], as_of)


def has_slots(data) -> F.Column:
    """True when a document's ``data`` holds at least one time slot (so its
    bronze rows, and with them its place, exist)."""
    return F.coalesce(
        F.exists(data, lambda e: F.coalesce(F.exists(e["cuaca"], lambda day: F.size(day) > 0), F.lit(False))),
        F.lit(False),
    )


def silver_locations_from_documents(documents: DataFrame, as_of) -> DataFrame:
    """``silver_locations`` computed per document instead of per slot row.

    Every slot row of a document repeats the document's location, so the
    distinct places are those of the documents that have at least one slot;
    this skips unnesting the documents."""
    located = flatten_struct(documents.where(has_slots(F.col("data"))), "lokasi")
    return audit_columns(distinct_rows(place_columns(located)), ["created_at", "updated_at"], as_of)


# ---------------------------------------------------------------- reference SQL


def silver_guests_body(title=q.title_case, source: str = "guest_checkins", keep: str = "") -> str:
    return f"""SELECT {keep}{q.trim('kode_undangan')} AS invitation_code, {q.trim('kode_tamu')} AS guest_code,
  {q.dayfirst_timestamp('created_at')} AS arrived_at, {title('nama')} AS name, {title('alamat')} AS address,
  {q.lenient_int('nominal')} AS amount, {q.trim('pihak')} AS side
FROM {source}"""


def silver_invitations_body(title=q.title_case, source: str = "invitation_list", keep: str = "") -> str:
    return f"""SELECT {keep}{q.trim('kode_undangan')} AS invitation_code, {title('nama')} AS name,
  {title('alamat')} AS address, {q.trim('jenis_kelamin')} AS gender
FROM {source}"""


def silver_guests_sql(as_of_sql: str) -> str:
    return f"SELECT *, CAST({as_of_sql} AS TIMESTAMP) AS updated_at FROM ({silver_guests_body()})"


def silver_invitations_sql(as_of_sql: str) -> str:
    stamp = f"CAST({as_of_sql} AS TIMESTAMP)"
    return f"SELECT *, {stamp} AS created_at, {stamp} AS updated_at FROM ({silver_invitations_body()})"


def weather_readings_body(source: str, keep: str = "") -> str:
    return f"""SELECT {keep}{q.surrogate_key('local_datetime', 'weather_desc')} AS weather_id,
  {q.iso_timestamp('datetime')} AS datetime, {q.iso_timestamp('local_datetime')} AS local_datetime,
  {q.lenient_int('t')} AS temperature, weather_desc, {q.lenient_int('hu')} AS humidity,
  {q.lenient_double('ws')} AS wind_speed, {q.lenient_double('tp')} AS precipitation
FROM {source}"""


def place_body(source: str, keep: str = "") -> str:
    return f"""SELECT {keep}{q.surrogate_key('provinsi', 'kotkab')} AS location_id,
  trim(lower(provinsi), ' ') AS province, trim(lower(kotkab), ' ') AS regency,
  trim(lower(kecamatan), ' ') AS district, trim(lower(desa), ' ') AS village,
  {q.trim('lon')} AS longitude, {q.trim('lat')} AS latitude, {q.trim('timezone')} AS timezone
FROM {source}"""


FLAT_SLOTS_SQL = f"""SELECT payload_id, landed_at, {', '.join(f'lokasi.{f} AS {f}' for f in ('provinsi', 'kotkab', 'kecamatan', 'desa', 'lon', 'lat', 'timezone'))},
  {', '.join(f'slot.{f} AS {f}' for f in ('datetime', 'local_datetime', 't', 'weather_desc', 'hu', 'ws', 'tp'))}
FROM ({FORECAST_SLOTS_SQL})"""


def silver_weather_sql(as_of_sql: str) -> str:
    stamp = f"CAST({as_of_sql} AS TIMESTAMP)"
    body = weather_readings_body(f"({BRONZE_FORECAST_SQL})")
    return f"SELECT *, {stamp} AS created_at, {stamp} AS updated_at FROM (SELECT DISTINCT * FROM ({body}))"


def silver_locations_sql(as_of_sql: str) -> str:
    stamp = f"CAST({as_of_sql} AS TIMESTAMP)"
    body = place_body(f"({BRONZE_FORECAST_SQL})")
    return f"SELECT *, {stamp} AS created_at, {stamp} AS updated_at FROM (SELECT DISTINCT * FROM ({body}))"


SILVER_GUESTS_SQL = silver_guests_sql(q.max_landed("guest_checkins"))
SILVER_INVITATIONS_SQL = silver_invitations_sql(q.max_landed("invitation_list"))
SILVER_WEATHER_SQL = silver_weather_sql(q.max_landed("forecast_payloads"))
SILVER_LOCATIONS_SQL = silver_locations_sql(q.max_landed("forecast_payloads"))
CLEAN_GUESTS_WORDS_SQL = silver_guests_body(q.title_case_words)
CLEAN_INVITATIONS_WORDS_SQL = silver_invitations_body(q.title_case_words)
