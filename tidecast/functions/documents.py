"""Strict JSON parsing in a single pass over the text."""

from __future__ import annotations

_JSON_OPTIONS = "map('allowSingleQuotes', 'false')"


def _checksum(text: str) -> str:
    return f"string(xxhash64({text}))"


def parse_wrapped_json(text: str, schema: str) -> str:
    """Parse ``text`` as a struct or an ``array<string>``. Store the result in a column for ``extract_complete_json``.

    ``from_json`` alone ignores trailing content and returns partial results for truncated input. To detect both,
    the text is wrapped in an array whose second element is a sentinel holding its checksum. A stray bracket closes
    the array before the sentinel, and the input cannot forge one because it would have to contain its own hash.
    A type mismatch still nulls only the affected field.
    """
    if schema.startswith("struct<"):
        schema = f"{schema[:-1]}, enclosure_seal: string>"
        prefix = '{"enclosure_seal":'
        suffix = "}"
    else:
        prefix, suffix = "[", "]"
    wrapped = f"""concat('[', {text}, ',{prefix}"', {_checksum(text)}, '"{suffix}]')"""
    return f"from_json({wrapped}, 'array<{schema}>', {_JSON_OPTIONS})"


def extract_complete_json(parsed: str, text: str, schema: str) -> str:
    """Extract the value parsed by ``parse_wrapped_json``; null unless the text was exactly one complete JSON value."""
    sentinel = (
        f"get({parsed}, 1).enclosure_seal"
        if schema.startswith("struct<")
        else f"get(get({parsed}, 1), 0)"
    )
    return f"IF({sentinel} = {_checksum(text)}, get({parsed}, 0), NULL)"
