"""JSON rules that follow Python's standard ``json`` module exactly.

The memory tools accept a value when Python's reader does: white space around
the value, ``NaN`` and infinities as numbers and repeated keys (last value
wins) are accepted; trailing text, empty text and single quotes are not.
Spark's JSON readers differ on each of these points, so these rules are
Arrow-batched pandas UDFs: one call per batch of rows, no per-row JVM round trip.
A value nested deeper than the reader can follow is invalid. Content blocks are
cleaned in the same way, as every value that stays has to keep its written form.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
OK = "ok"


def _status(text) -> str:
    if text is None:
        return INVALID_JSON
    try:
        value = json.loads(text)
    except (ValueError, TypeError, RecursionError):
        return INVALID_JSON
    return OK if isinstance(value, dict) else NOT_OBJECT


@pandas_udf(StringType())
def _json_object_status(texts: pd.Series) -> pd.Series:
    return pd.Series([_status(t) for t in texts], dtype="object")


def json_object_status(col: Column) -> Column:
    """``ok`` for a JSON object, ``not_object`` for other JSON, ``invalid_json`` otherwise."""
    return _json_object_status(col)


def _canonical(text):
    if text is None:
        return None
    try:
        return json.dumps(json.loads(text))
    except (ValueError, TypeError, RecursionError):
        return None


@pandas_udf(StringType())
def _canonical_json(texts: pd.Series) -> pd.Series:
    return pd.Series([_canonical(t) for t in texts], dtype="object")


def canonical_json(col: Column) -> Column:
    """The value written back by Python's ``json.dumps``: ``', '`` and ``': '``
    separators, first-seen key order, non-ASCII escaped, shortest numbers."""
    return _canonical_json(col)


_SPACE = re.compile(r"[ \t\n\r]*")


def _no_number(name: str):
    raise ValueError(name)


_STRICT = json.JSONDecoder(parse_constant=_no_number)


def _members(text: str, at: int):
    """``(key, value, written)`` of the members of the valid array or object that opens at ``at``."""
    def token(position: int) -> int:
        return _SPACE.match(text, position).end()

    named, key, at = text[at] == "{", None, token(at + 1)
    while text[at] not in "]}":
        if named:
            key, at = scanstring(text, at + 1)
            at = token(token(at) + 1)
        value, end = _STRICT.scan_once(text, at)
        yield key, value, text[at:end]
        at = token(end)
        if text[at] == ",":
            at = token(at + 1)


def _sanitized(text):
    try:
        if text is None or not isinstance(_STRICT.decode(text), list):
            return text
    except (ValueError, RecursionError):
        return text
    blocks = []
    for _, block, written in _members(text, _SPACE.match(text).end()):
        if isinstance(block, dict):
            fields = {key: part for key, _, part in _members(written, 0)}
            if block.get("type") == "text":
                fields = {"type": '"text"', "text": fields.get("text", '""')}
            else:
                fields.pop("id", None)
            written = "{" + ", ".join(f"{json.dumps(key)}: {part}" for key, part in fields.items()) + "}"
        blocks.append(written)
    return "[" + ", ".join(blocks) + "]"


@pandas_udf(StringType())
def _sanitized_blocks(texts: pd.Series) -> pd.Series:
    return pd.Series([_sanitized(t) for t in texts], dtype="object")


def sanitize_blocks(text: Column) -> Column:
    """A JSON array of content blocks as a model API accepts it.

    Text blocks keep ``type`` and ``text`` only (``""`` where it is missing), and
    other objects lose ``id``. Of a repeated key the last value counts. All else
    stays as it is written, numbers of any size too, and so does a text that is no
    JSON array.
    """
    return _sanitized_blocks(text)
