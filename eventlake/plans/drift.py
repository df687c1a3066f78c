"""Comparison of fetched forecast documents with the fields that the lake reads.

The readers have a fixed schema and skip what it does not list, so a field that the
service renames or retypes would silently turn NULL.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from ..schemas import LOCATION_FIELDS, SLOT_FIELDS
from ..sources.lake import read_json_inferred
from ..sources.landing import is_json_object

_SLOT = "data[].cuaca[][]"

#: Every path of a forecast document and the kind of value expected there.
EXPECTED_FIELDS = {
    "lokasi": "object", "data": "array", "data[]": "object", "data[].cuaca": "array", "data[].cuaca[]": "array", _SLOT: "object",
    **{f"lokasi.{name}": "string" for name in LOCATION_FIELDS},
    **{f"{_SLOT}.{name}": "string" for name in SLOT_FIELDS},
}

_KINDS = {tuple: "object", list: "array", str: "string", bool: "boolean", float: "number", int: "number"}


def field_kinds(document: str) -> dict[str, set[str]]:
    """Every path inside a JSON object, with the kinds of its values that are not null.

    A path joins the keys by dots and adds ``[]`` for each list entered."""
    found: dict[str, set[str]] = {}
    # Objects are read as tuples of pairs, which keeps repeated keys; numbers are not computed.
    open_values = [("", json.loads(document, object_pairs_hook=tuple, parse_int=float))]
    while open_values:
        path, value = open_values.pop()
        if path:
            kinds = found.setdefault(path, set())
            if value is not None:
                kinds.add(_KINDS[type(value)])
        if isinstance(value, tuple):
            open_values += [(f"{path}.{key}" if path else key, inner) for key, inner in value]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]
    return found


def _fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(field, sorted(kinds), fetched) for body, fetched in zip(batch["body"], batch["fetched_at"]) for field, kinds in field_kinds(body).items()]
        yield pd.DataFrame(rows, columns=["field", "kinds", "fetched_at"])


def forecast_schema_drift(responses: DataFrame) -> DataFrame:
    """One row per field that is expected or occurs in a usable response.

    ``change`` is ``missing`` when no response has the field, ``new`` when it is not
    expected, ``retyped`` when it holds a value of another kind than expected, and
    otherwise ``none``.  Responses that are no JSON object are left out."""
    documents = responses.where(is_json_object(F.col("body"))).select("body", "fetched_at")
    fields = documents.mapInPandas(_fields, "field string, kinds array<string>, fetched_at timestamp_ntz")
    found = fields.groupBy("field").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias("kinds"), F.count(F.lit(1)).alias("documents"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
    )
    expected = responses.sparkSession.createDataFrame(list(EXPECTED_FIELDS.items()), "field string, expected string")
    change = (
        F.when(F.col("documents").isNull(), "missing").when(F.col("expected").isNull(), "new")
        .when(F.size(F.array_remove("kinds", F.col("expected"))) > 0, "retyped").otherwise("none")
    )
    return found.join(expected, "field", "full").select(
        "field", change.alias("change"), F.coalesce("kinds", F.array().cast("array<string>")).alias("kinds"),
        F.coalesce("documents", F.lit(0)).alias("documents"), "first_seen", "last_seen",
    )


def _typed_fields(kind: DataType, path: str = "") -> dict[str, str]:
    """Every path of an inferred type and the kind of its values."""
    if isinstance(kind, StructType):
        own, inner = "object", [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in kind.fields]
    elif isinstance(kind, ArrayType):
        own, inner = "array", [(f"{path}[]", kind.elementType)]
    else:
        own, inner = ("string" if isinstance(kind, StringType) else "boolean" if isinstance(kind, BooleanType) else "number"), []
    found = {path: own} if path else {}
    for name, value in inner:
        found |= _typed_fields(value, name)
    return found


def landed_schema_changes(spark: SparkSession, raw_dir: str) -> dict[str, str]:
    """Fields of the landed documents in ``raw_dir`` that differ from what the lake reads:
    ``missing``, ``new`` or ``retyped``, by path.  A quick look before a refresh: it takes the
    schema that Spark infers over all files, in which a field of several kinds is a string."""
    found = _typed_fields(read_json_inferred(spark, raw_dir).schema)
    changes = {field: "missing" if field not in found else "retyped" for field, kind in EXPECTED_FIELDS.items() if found.get(field) != kind}
    return changes | {field: "new" for field in found if field not in EXPECTED_FIELDS}
