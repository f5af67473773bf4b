"""Expressions for strictly parsing JSON text into VARIANT while preserving numbers.

``try_parse_json`` has two limitations. It ignores trailing content after the first value, and it does not
preserve numbers: ``2.0`` becomes ``2`` and a 39-digit integer becomes a double. To work around this, the text
is wrapped in an array that must end with a sentinel, and affected numbers are encoded as strings prefixed with
``NUMBER_MARKER``. The expressions in ``json_values`` recognize the marker and strip it from their output.
"""

import secrets
import string

from runlens.functions.float_text import format_plain_decimal

# The markers are random, like a MIME boundary, to avoid collisions with document content. They differ between
# applications, so persist the JSON text rather than the parsed VARIANT.
NUMBER_MARKER = f"§{secrets.token_hex(8)}"
_END_MARKER = secrets.token_hex(8)

# The patterns below use possessive quantifiers so that Java matches long inputs iteratively, not recursively.

# Java matches a character class several times faster when it lists the characters instead of using ranges.
_COMMON_NON_DIGITS = rf'(?>[{string.ascii_letters}_.,:"{{}}\[\] \r\n\t]*)'
_SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
_OTHER_NON_DIGIT = rf"(?!{_SURROGATE})[^\d\x{{FFFD}}]"
# Match a fraction or exponent only where a JSON value can end, to avoid false positives such as "v1.10.0".
_END_OF_FLOAT = r"[.eE][-+]?\d++\s*+(?:[,\]}]|\z)"
_SAFE_DIGITS = rf"\d{{1,38}}+(?!\d|{_END_OF_FLOAT})"
_FAST_PATH_PATTERN = rf"^{_COMMON_NON_DIGITS}(?:(?:{_SAFE_DIGITS}|{_OTHER_NON_DIGIT}){_COMMON_NON_DIGITS})*+\z"

# These split the text into passthrough segments and individual numbers that may need a marker.
_STRING = r'"(?:[^"\\]+|\\.)*+"?'
_SHORT_INTEGER = r"-?\d{1,38}+(?![-+.\deE])"
_PASSTHROUGH_SEGMENT = rf'(?:[^"\d-]+|{_STRING}|{_SHORT_INTEGER})++'
# Include a trailing colon in the segment; otherwise quoting the number would turn it into a valid key.
_NUMBER = r"[-\d][-+.\deE]*+(?:\s*+:)?"
_SEGMENT = f"(?s){_PASSTHROUGH_SEGMENT}|{_NUMBER}"

_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_UP_TO_LONE_SURROGATE = (
    rf"(?s)\G((?:[^\\]++|{_SURROGATE_PAIR}|(?!{_SURROGATE})\\.)*+){_SURROGATE}"
)

_LONG_INTEGER = r"^-?[1-9]\d{38,}+\z"
_FLOAT = r"^-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][-+]?\d++)?\z"
# Up to 15 digits always round-trip through a double, so these floats are already in their shortest form.
_SHORT_PLAIN_FLOAT = r"^-?(?=.{3,16}\z)(?:0|[1-9]\d*)\.(?:0|\d*[1-9])\z"


def can_skip_preprocessing(text: str) -> str:
    """Return true only if ``text`` has no numbers to mark, surrogate escapes or invalid UTF-8 (the common case)."""
    return f"{text} RLIKE r'{_FAST_PATH_PATTERN}'"


def wrap_in_array(text: str) -> str:
    """Wrap ``text`` in a JSON array that ends with a sentinel; see ``is_single_value``."""
    return f"""concat('[', {text}, ',"{_END_MARKER}"]')"""


def is_single_value(parsed_array: str) -> str:
    """Check, after parsing, whether the text passed to ``wrap_in_array`` was exactly one JSON value."""
    return f"try_variant_get({parsed_array}, '$[1]', 'string') = '{_END_MARKER}'"


def replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogate escapes with ``?``, as UTF-8 encoding will, so duplicate keys can be detected."""
    return f"regexp_replace({text}, r'{_UP_TO_LONE_SURROGATE}', '$1?')"


def mark_numbers(text: str) -> str:
    """Encode floats and very long integers as marked strings. Malformed numbers are left to fail parsing."""
    marked = f"""
        CASE WHEN piece RLIKE r'{_SHORT_PLAIN_FLOAT}|{_LONG_INTEGER}' THEN concat('"{NUMBER_MARKER}', piece, '"')
             WHEN piece RLIKE r'{_FLOAT}' THEN concat('"{NUMBER_MARKER}', {format_plain_decimal("piece")}, '"')
             ELSE piece END"""
    return f"array_join(transform(regexp_extract_all({text}, r'{_SEGMENT}', 0), piece -> {marked}), '')"
