"""Each kind of change in the fields of forecast documents."""

from __future__ import annotations

import datetime as dt
import json
from eventlake.plans.drift import EXPECTED_FIELDS, field_kinds, forecast_schema_drift, landed_schema_changes
from eventlake.schemas import LOCATION_FIELDS, SLOT_FIELDS

T0 = dt.datetime(2026, 3, 5)


def _document(**changes) -> dict:
    # Made-up forecast document.
    slot = dict.fromkeys(SLOT_FIELDS, "1") | changes
    return {"lokasi": dict.fromkeys(LOCATION_FIELDS, "x"), "data": [{"cuaca": [[slot]]}]}


def _drift(spark, bodies):
    rows = [(k, T0 + dt.timedelta(days=k), body if isinstance(body, (str, type(None))) else json.dumps(body)) for k, body in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "response_id bigint, fetched_at timestamp_ntz, body string")
    return {r.field: tuple(r)[1:] for r in forecast_schema_drift(frame).collect()}


def test_new_missing_and_retyped_fields(spark):
    renamed = _document(t=31, hu=None, extra={"a.b": [True, 2.5]})
    del renamed["lokasi"]["desa"]
    found = _drift(spark, [_document(), renamed, "<html>", None, "[1]", '{"data": null, "lokasi": {"lat": 1e999}}'])
    slot = "data[].cuaca[][]"
    assert found["lokasi.desa"] == ("none", ["string"], 1, T0, T0)
    assert found[f"{slot}.t"] == ("retyped", ["number", "string"], 2, T0, T0 + dt.timedelta(days=1))
    assert found[f"{slot}.hu"] == ("none", ["string"], 2, T0, T0 + dt.timedelta(days=1))
    assert found[f"{slot}.extra.a.b[]"] == ("new", ["boolean", "number"], 1, *[T0 + dt.timedelta(days=1)] * 2)
    assert found["data"] == ("none", ["array"], 3, T0, T0 + dt.timedelta(days=5))
    assert found["lokasi.lat"][:2] == ("retyped", ["number", "string"])
    assert {f for f, row in found.items() if row[0] == "new"} == {f"{slot}.extra", f"{slot}.extra.a.b", f"{slot}.extra.a.b[]"}


def test_without_documents_every_expected_field_is_missing(spark):
    assert _drift(spark, ["not found"]) == {field: ("missing", [], 0, None, None) for field in EXPECTED_FIELDS}


def test_deep_documents_and_long_numbers():
    body = '{"a": ' + "[" * 900 + "1" * 5000 + "]" * 900 + "}"
    assert field_kinds(body)["a" + "[]" * 900] == {"number"}


def test_inferred_schema_of_landed_documents(spark, scratch):
    def land(*documents):
        spark.createDataFrame([(json.dumps(d),) for d in documents], "value string").coalesce(1).write.mode("append").text(scratch)

    land(_document(), _document())
    assert landed_schema_changes(spark, scratch) == {}
    changed = _document(t=31, wind={"gusts": [True]})
    land({"data": changed["data"], "lokasi": {**changed["lokasi"], "lat": 1.5}})
    slot = "data[].cuaca[][]"
    assert landed_schema_changes(spark, scratch) == {f"{slot}.wind": "new", f"{slot}.wind.gusts": "new", f"{slot}.wind.gusts[]": "new"}
    only = f"{scratch}-renamed"
    spark.createDataFrame([('{"lokasi": {"desa": 5}, "data": []}',)], "value string").write.text(only)
    found = landed_schema_changes(spark, only)
    assert found["lokasi.desa"] == "retyped" and found["lokasi.lat"] == "missing" and "lokasi" not in found
