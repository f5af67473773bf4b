"""Non-recursive fallback parser for the few documents that Spark's JSON parser rejects. Runs on executors.

Most of these are malformed, and ``diagnose`` reports the cause and location. The rest are valid but exceed
Spark's limits on nesting, keys and strings, and ``to_variant`` encodes them as Spark's parser would have.
"""

import json
import re
import struct
import sys
from collections.abc import Callable, Iterator
from itertools import accumulate

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark serializes VARIANTs recursively, so much deeper nesting could overflow the stack. The size limit is Spark's.
MAX_VARIANT_DEPTH = 2000
MAX_VARIANT_BYTES = 128 * 1024 * 1024

_BYTE_ORDER_MARKS = (b"\xef\xbb\xbf", b"\xff\xfe", b"\xfe\xff")
# The first two bytes of well-formed three-byte and four-byte UTF-8 sequences.
_UTF8_THREE_BYTE_PREFIX = (
    rb"(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])"
)
_UTF8_FOUR_BYTE_PREFIX = rb"(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])"
_UTF8_MULTIBYTE_PREFIX = rb"(?:[\xC2-\xDF]|%b|%b[\x80-\xBF])" % (
    _UTF8_THREE_BYTE_PREFIX,
    _UTF8_FOUR_BYTE_PREFIX,
)
_STRING_CONTENT = (
    rb'(?:[ !#-\[\]-\x7F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4}|%b[\x80-\xBF])*+'
    % _UTF8_MULTIBYTE_PREFIX
)
_TRUNCATED_CHARACTER = rb"\\(?:u[0-9A-Fa-f]{0,3})?|%b|%b|[\xE0-\xF4]" % (
    _UTF8_MULTIBYTE_PREFIX,
    _UTF8_FOUR_BYTE_PREFIX,
)
# Matches the longest valid scalar prefix. The match ends with a capture group only if the scalar is complete.
_SCALAR = re.compile(
    rb'"%b(?:(")|%b)?' % (_STRING_CONTENT, _TRUNCATED_CHARACTER)
    + rb"|-?(0|[1-9]\d*)(?:\.(?!\d)|(\.\d+)?(?:[eE][-+]?(\d+)?)?)|-"
    + rb"|(true|false|null)|t(?:ru?)?|f(?:a(?:ls?)?)?|n(?:ul?)?|"
)
_WHITESPACE = re.compile(rb"[ \t\n\r]*")

# VARIANT header bytes. Containers and the metadata dictionary use four-byte sizes.
_CONSTANTS = {b"null": b"\x00", b"true": b"\x04", b"false": b"\x08"}
_BIGINT = b"\x18"
_WHOLE_DECIMAL = b"\x28\x00"
_STRING = b"\x40"
_LIST = b"\x1f"
_OBJECT = b"\x7e"
_DICTIONARY = b"\xc1"


class MalformedJsonError(ValueError):
    """Invalid JSON. ``offset`` is the byte length of the longest valid prefix, which may be a complete document."""

    def __init__(self, offset: int, after_document: bool = False):
        super().__init__(offset, after_document)
        self.offset = offset
        self.after_document = after_document


def tokenize_json(content: bytes) -> Iterator[bytes]:
    """Yield the brackets, keys and scalars of exactly one strict UTF-8 JSON value, or raise ``MalformedJsonError``."""
    bracket_stack = []
    expected = "value"
    can_close = False
    position = 0
    while True:
        position = _WHITESPACE.match(content, position).end()
        byte = content[position : position + 1]
        if expected == "comma" and not bracket_stack:
            if byte:
                raise MalformedJsonError(position, after_document=True)
            return
        if can_close and byte == bracket_stack[-1]:
            yield bracket_stack.pop()
            expected = "comma"
        elif (expected, byte) in (("comma", b","), ("colon", b":")):
            expected = "key" if byte + bracket_stack[-1] == b",}" else "value"
            can_close = False
        elif expected == "value" and byte in (b"[", b"{"):
            yield byte
            bracket_stack.append(b"]" if byte == b"[" else b"}")
            expected = "value" if byte == b"[" else "key"
            can_close = True
        elif expected == "value" or (expected, byte) == ("key", b'"'):
            match = _SCALAR.match(content, position)
            if not match.lastindex or match.end(match.lastindex) < match.end():
                raise MalformedJsonError(match.end())
            yield match[0]
            expected, can_close = (
                ("comma", True) if expected == "value" else ("colon", False)
            )
            position = match.end() - 1
        else:
            raise MalformedJsonError(position)
        position += 1


def fold_json(
    content: bytes,
    on_scalar: Callable[[bytes], object],
    combine: Callable[[list | dict], object],
) -> object:
    """Reduce a JSON document bottom-up. For duplicate keys, the last value is kept."""
    stack: list[list] = [[]]
    in_object = [False]
    for token in tokenize_json(content):
        if token in (b"[", b"{"):
            stack.append([])
            in_object.append(token == b"{")
        elif token in (b"]", b"}"):
            items = stack.pop()
            stack[-1].append(
                combine(
                    dict(zip(items[::2], items[1::2], strict=True))
                    if in_object.pop()
                    else items
                )
            )
        else:
            is_key = in_object[-1] and len(stack[-1]) % 2 == 0
            stack[-1].append(json.loads(token) if is_key else on_scalar(token))
    return stack[0][0]


def diagnose(content: bytes) -> tuple[str, int, int] | None:
    """Return the cause, byte offset and line number of the parse error, or None if ``content`` is valid JSON."""
    try:
        for _ in tokenize_json(content):
            pass
    except MalformedJsonError as error:
        causes = {
            "empty": _WHITESPACE.fullmatch(content),
            "byte_order_mark": content.startswith(_BYTE_ORDER_MARKS),
            "cut": error.offset == len(content),
            "trailing_content": error.after_document,
            "bad_encoding": content.decode(errors="ignore").encode() != content,
        }
        detail = next(
            (cause for cause, applies in causes.items() if applies), "malformed"
        )
        return detail, error.offset, 1 + content.count(b"\n", 0, error.offset)
    return None


def to_variant(content: bytes) -> dict[str, bytes] | None:
    """Encode JSON as VARIANT ``value`` and ``metadata``. All numbers must be integers of at most 38 digits.

    Returns None for malformed JSON, and a VARIANT null for a document that exceeds the depth or size limit.
    """
    keys: dict[str, int] = {}

    def encode_container(items: list | dict) -> tuple[bytes, int]:
        head = _LIST + _sizes(len(items))
        if isinstance(items, dict):
            head = _OBJECT + _sizes(
                len(items), *(keys.setdefault(key, len(keys)) for key in sorted(items))
            )
            items = [items[key] for key in sorted(items)]
        depth = 1 + max((depth for _, depth in items), default=0)
        return (
            head + _pack_with_offsets([value for value, _ in items])
            if depth <= MAX_VARIANT_DEPTH
            else b""
        ), depth

    if _is_definitely_malformed(content):
        return None
    try:
        value, depth = fold_json(
            content, lambda token: (_encode_scalar_variant(token), 0), encode_container
        )
    except ValueError:
        return None
    metadata = (
        _DICTIONARY
        + _sizes(len(keys))
        + _pack_with_offsets([key.encode() for key in keys])
    )
    if depth > MAX_VARIANT_DEPTH or max(len(value), len(metadata)) > MAX_VARIANT_BYTES:
        return to_variant(b"null")
    return {"value": value, "metadata": metadata}


def _is_definitely_malformed(content: bytes) -> bool:
    """Pre-check with ``json.loads``: much faster than ``tokenize_json``, but inconclusive for very deep nesting."""
    try:
        json.loads(content)
    except (ValueError, RecursionError) as error:
        return isinstance(error, ValueError)
    return False


def _encode_scalar_variant(token: bytes) -> bytes:
    if token in _CONSTANTS:
        return _CONSTANTS[token]
    if token.startswith(b'"'):
        encoded = json.loads(token).encode()
        return _STRING + _sizes(len(encoded)) + encoded
    number = int(token)
    header, size = (_BIGINT, 8) if -(2**63) <= number < 2**63 else (_WHOLE_DECIMAL, 16)
    return header + number.to_bytes(size, "little", signed=True)


def _sizes(*numbers: int) -> bytes:
    return struct.pack(f"<{len(numbers)}I", *numbers)


def _pack_with_offsets(parts: list[bytes]) -> bytes:
    return _sizes(0, *accumulate(map(len, parts))) + b"".join(parts)
