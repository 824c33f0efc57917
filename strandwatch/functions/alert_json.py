"""The wire format of an alert: a JSON object whose only field maps a label to the whole log line."""

from pyspark.sql import Column
from pyspark.sql.functions import create_map, from_json, get, map_entries, to_json, when

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SINGLE_STRING_FIELD_PATTERN = r"[ \t\r\n]*+".join(
    [r"\A", r"\{", _STRING, ":", _STRING, r"\}", r"\z"]
)


def encode_alert(label: Column, line: Column) -> Column:
    """Serialize an alert as ``{"<label>":"<line>"}``, or return null if the label is null."""
    return when(label.isNotNull(), to_json(create_map(label, line)))


def decode_alert(value: Column) -> Column:
    """Parse a JSON object with one string field into a ``label``/``line`` struct; return null for other input.

    Spark's JSON parser accepts numbers, single quotes and trailing text, so the format is validated first.
    """
    entry = get(map_entries(from_json(value, "map<string, string>")), 0)
    return when(
        value.rlike(_SINGLE_STRING_FIELD_PATTERN),
        entry.cast("struct<label: string, line: string>"),
    )
