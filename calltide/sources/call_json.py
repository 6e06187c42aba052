"""Strict parsing of a single JSON line from a delivered file.

Spark's ``from_json`` ignores trailing content after an object and coerces numbers to strings, so it
would accept invalid lines. Checking for both in SQL takes two parses and is three times slower than this.
"""

from __future__ import annotations

import datetime
import json
import re
from typing import Any, NoReturn

from calltide.sources.schemas import CALL_FIELDS

_TIMESTAMP_PATTERN = re.compile(r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d", re.ASCII)
_INTEGER_LIMIT = {"int": 2**31, "bigint": 2**63}
_MAX_INTEGER_DIGITS = 20


def judge_line(line: str) -> dict[str, Any]:
    """Parse and validate a line, returning its call columns and ``field_names``, or a rejection ``reason``.

    The reasons, in order of precedence, are 'malformed' (not exactly one standard JSON object),
    'bad_type' (a field does not match its declared type) and 'no_id'.
    """
    try:
        fields = json.loads(
            line, parse_constant=_reject_constant, parse_int=_parse_integer
        )
    except (ValueError, RecursionError):
        fields = None
    if not isinstance(fields, dict):
        return {"reason": "malformed"}
    try:
        call = {
            column: _coerce_value(fields.get(name), data_type)
            for name, column, data_type in CALL_FIELDS
        }
    except ValueError:
        return {"reason": "bad_type"}
    if call["call_id"] is None:
        return {"reason": "no_id"}
    return call | {"field_names": [_replace_lone_surrogates(name) for name in fields]}


def _coerce_value(value: Any, data_type: str) -> Any:
    if value is None:
        return None
    if (
        type(value) is int
        and data_type in _INTEGER_LIMIT
        and -_INTEGER_LIMIT[data_type] <= value < _INTEGER_LIMIT[data_type]
    ):
        return value
    if type(value) is str and data_type == "string":
        return _replace_lone_surrogates(value)
    if (
        type(value) is str
        and data_type == "timestamp_ntz"
        and _TIMESTAMP_PATTERN.fullmatch(value)
    ):
        return datetime.datetime.fromisoformat(value)
    raise ValueError(f"Not a {data_type}")


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON allows but UTF-8 cannot encode, with U+FFFD."""
    return (
        text
        if text.isascii()
        else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    )


def _parse_integer(digits: str) -> int | float:
    """Parse an integer, using a float for very long values, which Python may reject and no column can hold."""
    return int(digits) if len(digits) <= _MAX_INTEGER_DIGITS else float(digits)


def _reject_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")
