"""JSON layouts of the hand-off messages between stages.

A play keyed by user travels as
``{"userId": s, "track": {"timestamp": n, "artistId": s, "artistName": s,
"trackId": s, "trackName": s}}``; a closed session as key ``{"userId": s,
"start": n, "end": n}`` with a JSON array of track objects as value.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from cadence.schemas import TEXT_FIELDS, WIRE_TRACK

# JSON field names of a track, paired with our column names.
WIRE_NAMES = {
    "ts_ms": "timestamp",
    "artist_id": "artistId",
    "artist_name": "artistName",
    "track_id": "trackId",
    "track_name": "trackName",
}

_DIGITS = r"\A[0-9]+\z"
_OBJECT_START = r"\A[ \t\r\n]*\{"


def non_negative_integer(text: Column) -> Column:
    """A bigint from text made only of digits, else null."""
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def json_document(text: Column) -> Column:
    """``text`` parsed as the elements of a JSON array; null if it is not JSON.

    A parser stops behind the first value, so that text after it would go unnoticed; here it
    makes a second element or breaks the array.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def is_single(doc: Column) -> Column:
    """Whether the text of a :func:`json_document` was exactly one JSON value."""
    return doc.isNotNull() & F.try_variant_get(doc, "$[1]", "variant").isNull()


def parse_user_track(text: Column, doc: Column) -> dict[str, Column]:
    """Pieces of a play hand-off value: whether it is a JSON object, its timestamp and the four
    text fields (missing or null fields become empty strings).

    ``doc`` is the column that holds ``json_document(text)``. It is taken as a column because
    each piece would parse the text again if given the expression.
    """
    is_object = is_single(doc) & text.rlike(_OBJECT_START)
    stamp = F.try_variant_get(doc, "$[0].track.timestamp", "variant")
    # An integer token, or a string of digits; fractions, exponents and signs are refused.
    stamp_text = F.when(F.schema_of_variant(stamp).isin("BIGINT", "STRING"), stamp.cast("string"))
    out = {"is_object": is_object, "ts_ms": non_negative_integer(stamp_text)}
    for name in TEXT_FIELDS:
        out[name] = F.coalesce(
            F.try_variant_get(doc, f"$[0].track.{WIRE_NAMES[name]}", "string"), F.lit(""))
    return out


def user_track_json(user_id: Column, track: Column) -> Column:
    """The play hand-off value for a user and a track struct; nulls are written as JSON null."""
    wire = F.struct(
        user_id.alias("userId"),
        F.struct(*[track[k].alias(v) for k, v in WIRE_NAMES.items()]).alias("track"),
    )
    return F.to_json(wire, {"ignoreNullFields": "false"})


def session_key_json(user_id: Column, start_ms: Column, end_ms: Column) -> Column:
    """The session id as JSON: user and first and last play time."""
    return F.to_json(F.struct(user_id.alias("userId"), start_ms.alias("start"), end_ms.alias("end")))


def tracks_json(tracks: Column) -> Column:
    """A JSON array of track objects from an array of track structs."""
    wire = F.transform(tracks, lambda t: F.struct(*[t[k].alias(v) for k, v in WIRE_NAMES.items()]))
    return F.to_json(wire, {"ignoreNullFields": "false"})


def parse_session_key(doc: Column) -> dict[str, Column]:
    """user_id, start_ms and end_ms from a session-id key, a variant; nulls where they do not parse."""
    return {
        "user_id": F.when(F.try_variant_get(doc, "$.userId", "variant").isNotNull()
                          & (F.schema_of_variant(F.try_variant_get(doc, "$.userId", "variant")) == "STRING"),
                          F.try_variant_get(doc, "$.userId", "string")),
        "start_ms": _variant_integer(doc, "$.start"),
        "end_ms": _variant_integer(doc, "$.end"),
    }


def _variant_integer(doc: Column, path: str) -> Column:
    part = F.try_variant_get(doc, path, "variant")
    kind = F.schema_of_variant(part)
    return F.when(kind == "BIGINT", F.try_variant_get(doc, path, "bigint"))


def parse_tracks(text: Column) -> Column:
    """An array of track structs from a JSON array of track objects.

    Null when the text is not a JSON array. Missing or null text fields become empty
    strings; a timestamp that is not an integer becomes null. Every element counts as a track.
    """
    # A single element that is no object makes the whole array null; such arrays are read one by one.
    each = F.transform(F.from_json(text, T.ArrayType(T.StringType())), lambda e: F.from_json(e, WIRE_TRACK))
    wire = F.coalesce(F.from_json(text, T.ArrayType(WIRE_TRACK)), each)
    is_array = text.rlike(r"\A[ \t\r\n]*\[") & is_single(json_document(text))

    def to_track(t):
        fields = [non_negative_integer(t["timestamp"]).alias("ts_ms")]
        fields += [F.coalesce(t[WIRE_NAMES[n]], F.lit("")).alias(n) for n in TEXT_FIELDS]
        return F.struct(*fields)

    return F.when(is_array, F.transform(wire, to_track))
