"""Decode JSON file bodies into records on the executors, once per body and at any nesting depth.

Spark's JSON functions require a schema, sort member names or reformat numbers, but uploads must keep
their original structure, member order and number formatting. The module is pickled by value, so
executors do not need this package.
"""

import json
import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_ARRAY_START = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*")
_AFTER_ELEMENT = re.compile(r"[ \t\r\n]*(?:(?P<more>,)[ \t\r\n]*|\][ \t\r\n]*\Z)")
_STRING_OR_BRACKET = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|(?P<opens>[\[{])|(?P<closes>[\]}])'
)

# The names, JSON types and encoded values of an object's members.
Members = tuple[list[str], list[str], list[bytes | None]]


class _RawNumber(str):
    """The source text of a JSON number."""


class _RawObject(str):
    """The source text of a JSON object."""


class _RawArray(str):
    """The source text of a JSON array."""


_KINDS = {
    str: "string",
    _RawNumber: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
_KINDS |= {_RawObject: "object", _RawArray: "array"}


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _decode_deeply_nested(
    body: str, start: int, decoder: json.JSONDecoder
) -> tuple[object, int]:
    """Decode a container that exceeds the recursion limit, keeping its nested members as raw text.

    Each container is validated when it closes, with its child containers replaced by their offsets.
    """

    def slice_raw_json(span_start: str, span_end: str) -> str:
        return (_RawObject if body[int(span_start)] == "{" else _RawArray)(
            body[int(span_start) : int(span_end)]
        )

    stack, position = [(start, [])], start
    for token in _STRING_OR_BRACKET.finditer(body, start):
        if token["opens"]:
            stack[-1][1].append(body[position : token.start()])
            position = token.start()
            stack.append((position, []))
        elif token["closes"]:
            container_start, parts = stack.pop()
            value, position = (
                decoder.decode("".join(parts) + body[position : token.end()]),
                token.end(),
            )
            stack[-1][1].append(f"[{container_start},{position}]")
            if len(stack) == 1:
                if isinstance(value, dict):
                    value = {
                        name: (
                            slice_raw_json(*member)
                            if isinstance(member, list)
                            else member
                        )
                        for name, member in value.items()
                    }
                return value, position
    raise ValueError("a container is never closed")


def _decode_value_at(
    body: str, start: int, decoder: json.JSONDecoder
) -> tuple[Members | None, int]:
    """Decode the value at ``start`` and return its members (None if it is not an object) and end offset."""

    def extract_members(value: object, end: int) -> tuple[Members | None, int]:
        if not isinstance(value, dict):
            return None, end
        return (
            list(value),
            [_KINDS[type(member)] for member in value.values()],
            list(map(_encode_value, value.values())),
        ), end

    try:
        return extract_members(*decoder.raw_decode(body, start))
    except RecursionError:
        return extract_members(*_decode_deeply_nested(body, start, decoder))


def _iter_array_elements(
    body: str, start: int, decoder: json.JSONDecoder
) -> Iterator[Members | None]:
    """Lazily yield the members of each array element. Raises ValueError on reaching malformed input."""
    while True:
        members, end = _decode_value_at(body, start, decoder)
        yield members
        delimiter = _AFTER_ELEMENT.match(body, end)
        if delimiter is None:
            raise ValueError("the array neither goes on nor ends")
        if not delimiter["more"]:
            return
        start = delimiter.end()


def _iter_documents(body: str, decoder: json.JSONDecoder) -> Iterator[Members | None]:
    """Parse the body as a single document, falling back to JSON Lines and skipping invalid lines."""

    def parse_document(text: str) -> Members | None:
        members, end = _decode_value_at(text, _WHITESPACE.match(text).end(), decoder)
        if not _WHITESPACE.fullmatch(text, end):
            raise ValueError("the document is followed by more")
        return members

    try:
        yield parse_document(body)
    except ValueError:
        for line in () if body.lstrip().startswith("[") else body.split("\n"):
            try:
                yield parse_document(line)
            except ValueError:
                continue


def read_body(
    body: str, fold_case: bool = False
) -> tuple[list[bytes], None, list[tuple]]:
    """Return a file's column names, declared types (always None) and records as (positions, JSON types, values).

    With ``fold_case``, names that differ only in case map to one column, named after the first occurrence.
    """
    decoder = json.JSONDecoder(
        parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=_reject_constant
    )
    array_match = _ARRAY_START.match(body)
    columns, positions_by_layout, records = {}, {}, []

    def get_or_assign_position(name: str) -> int:
        return columns.setdefault(
            name.lower() if fold_case else name, (len(columns) + 1, name)
        )[0]

    try:
        objects = (
            _iter_array_elements(body, array_match.end(), decoder)
            if array_match
            else _iter_documents(body, decoder)
        )
        for names, json_types, values in filter(None, objects):
            if (layout := tuple(names)) not in positions_by_layout:
                positions_by_layout[layout] = list(map(get_or_assign_position, names))
            records.append((positions_by_layout[layout], json_types, values))
    except ValueError:
        return [], None, []
    return [_encode_value(name) for _, name in columns.values()], None, records


def _to_json_text(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json_text(name)}:{_to_json_text(member)}"
                for name, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json_text, value)) + "]"
    return value if isinstance(value, _RawNumber) else json.dumps(value)


def _encode_value(value) -> bytes | None:
    """Encode a string's content, or any other non-null value's JSON, as UTF-8. Unpaired surrogates become ``?``."""
    if value is None:
        return None
    return (value if isinstance(value, str) else _to_json_text(value)).encode(
        "utf-8", "replace"
    )
