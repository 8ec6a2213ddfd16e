r"""Strict reading of page bodies and typing of the review records in them.

A page body is ``{"reviews": [...]}``. Spark's own decoder turns every value into text and so forgets
which were strings, rewrites numbers (1.10 becomes 1.1) and stops at the end of the first value. So all
strings and numbers of a body are tagged before it is decoded: ``"text"`` becomes ``"~text"`` and
``1.10`` becomes ``"1.10~"``. Each record is then decoded on its own, so that one odd element cannot
null its neighbours: text fields keep JSON strings verbatim (other JSON values give their JSON text),
``stars`` reads a number or a decimal numeric string, ``product`` an integral number or string, and the
two flags accept JSON ``true``/``false`` only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import REVIEW_FIELDS

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
RECORD_DDL = f"struct<{', '.join(f'`~{name}`: string' for name in REVIEW_FIELDS)}>"

_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=[\s,\]}]|$)"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGRAL = r"^[+-]?[0-9]+(\.0*)?$"


def _decode(body: Column, member: str) -> Column:
    """The one JSON object in ``body`` read as ``member``; null if it is anything else or not alone."""
    tagged = F.regexp_replace(body, f"(?s){_STRING}|{_NUMBER}", '"$2~$1"')
    values = F.from_json(F.concat(F.lit("["), tagged, F.lit("]")), f"array<{member}>", STRICT)
    return F.when(F.size(values) == 1, values[0])


def decode_body(body: Column) -> Column:
    """Array of the tagged JSON text of each record, or null for a body that is not valid JSON or has none."""
    return _decode(body, "struct<`~reviews`: array<string>>")["~reviews"]


def decode_record(raw: Column) -> Column:
    """A record's fields as tagged texts; an element that is no object has none."""
    return F.from_json(F.when(raw.startswith("{"), raw), RECORD_DDL, STRICT)


def _untagged(text: Column) -> Column:
    """Plain JSON from the tagged text of an object or array."""
    numbers = F.regexp_replace(text, r'(?<!\\)"([0-9.eE+-]++)~"', "$1")
    return F.regexp_replace(numbers, r'(?<!\\)"~', '"')


def _value(field: Column) -> Column:
    """A string verbatim, any other value as its JSON text."""
    return F.when(field.startswith("~"), F.substr(field, F.lit(2))).when(field.endswith("~"), F.rtrim(field, F.lit("~"))).otherwise(_untagged(field))


def typed_record_columns(rec: Column) -> list[Column]:
    """The 13 review fields, typed, from a decoded record struct."""
    out = []
    for name in REVIEW_FIELDS:
        field = rec[f"~{name}"]
        text = _value(field)
        if name == "stars":
            text = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
        elif name == "product":
            text = F.when(text.rlike(_INTEGRAL), F.regexp_replace(text, r"\.0*$", "").try_cast("bigint"))
        elif name in ("deleted", "has_response"):
            text = F.when(field.isin("true", "false"), field == "true")
        out.append(text.alias(name))
    return out


def _quoted(text: Column) -> Column:
    """``text`` as a JSON string."""
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)


def _json(value: Column) -> Column:
    return F.coalesce(F.when(value.startswith("~"), _quoted(F.substr(value, F.lit(2)))).otherwise(_value(value)), F.lit("null"))


def replace_records(body: Column, change) -> Column:
    """``body`` with its ``reviews`` array rewritten, and null if it is not valid JSON.

    ``change(raw, json)`` gives the new JSON text of a record from its tagged text, which
    :func:`decode_record` reads, and its JSON text. All other members keep their values; a body without a
    ``reviews`` array stays as it is.
    """
    members = F.map_entries(_decode(body, "map<string, string>"))
    others = F.transform(
        F.filter(members, lambda m: m["key"] != "~reviews"),
        lambda m: F.concat(_quoted(F.substr(m["key"], F.lit(2))), F.lit(":"), _json(m["value"])),
    )
    records = F.array_join(F.transform(decode_body(body), lambda raw: change(raw, _json(raw))), ",")
    changed = F.concat(F.lit('{"reviews":['), records, F.lit("]"), F.array_join(F.transform(others, lambda m: F.concat(F.lit(","), m)), ""), F.lit("}"))
    valid = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT)
    return F.coalesce(changed, F.when(F.size(valid) == 1, body))
