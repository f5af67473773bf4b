"""Type inspection, conversion and formatting for parsed JSON values.

Each function takes a SQL expression for a VARIANT produced by ``parse_documents`` and returns a SQL expression.
Types are labelled ``dict``, ``list``, ``str``, ``int``, ``float``, ``bool`` and ``NoneType``. A missing value is
SQL NULL, which is distinct from a JSON null.
"""

from runlens.functions.json_text import NUMBER_MARKER
from runlens.functions.sql import let

# Casting to an empty struct checks a container's type or size without decoding its contents.
OPAQUE_LIST = "array<struct<>>"

_FALSY_JSON = (
    "null",
    "false",
    "0",
    f'"{NUMBER_MARKER}0.0"',
    f'"{NUMBER_MARKER}-0.0"',
    '""',
    "[]",
    "{}",
)


def is_dict(value: str) -> str:
    """Check whether the value is a JSON object; false if it is missing."""
    return f"(try_cast({value} AS struct<>) IS NOT NULL)"


def is_list(value: str) -> str:
    """Check whether the value is a JSON array; false if it is missing."""
    return f"(try_cast({value} AS {OPAQUE_LIST}) IS NOT NULL)"


def list_size(value: str) -> str:
    """Return the number of elements in a JSON array, or null for other types."""
    return f"array_size(try_cast({value} AS {OPAQUE_LIST}))"


def dict_size(value: str) -> str:
    """Return the number of distinct keys in a JSON object, or null for other types."""
    return f"array_size(map_keys(try_cast({value} AS map<string, struct<>>)))"


def is_truthy(value: str) -> str:
    """Check truthiness: false for JSON null, false, zero and empty strings, arrays and objects; null if missing."""
    falsy = ", ".join(f"'{text}'" for text in _FALSY_JSON)
    return f"(to_json({value}) NOT IN ({falsy}))"


def type_label(value: str) -> str:
    """Return the value's type label, or null if the value is missing."""
    scalar_label = variant_type_label(
        f"schema_of_variant({value})", f"CAST({value} AS string)"
    )
    return f"CASE WHEN {is_dict(value)} THEN 'dict' WHEN {is_list(value)} THEN 'list' ELSE {scalar_label} END"


def shallow_variant_type(value: str) -> str:
    """Return only the top-level type, since ``schema_of_variant`` can overflow the stack on deeply nested values."""
    scalar_type = f"schema_of_variant({value})"
    return f"CASE WHEN {is_dict(value)} THEN 'OBJECT' WHEN {is_list(value)} THEN 'ARRAY' ELSE {scalar_type} END"


def variant_type_label(variant_type: str, string: str) -> str:
    """Map a ``shallow_variant_type`` result to a type label. ``string`` holds the value when its type is STRING."""
    return f"""
        CASE WHEN {variant_type} = 'BIGINT' THEN 'int'
             WHEN {variant_type} = 'STRING' THEN
                 CASE WHEN NOT startswith({string}, '{NUMBER_MARKER}') THEN 'str'
                      WHEN contains({string}, '.') OR endswith({string}, 'inf') THEN 'float'
                      ELSE 'int' END
             WHEN {variant_type} = 'BOOLEAN' THEN 'bool'
             WHEN {variant_type} = 'VOID' THEN 'NoneType'
             WHEN startswith({variant_type}, 'ARRAY') THEN 'list'
             WHEN startswith({variant_type}, 'OBJECT') THEN 'dict'
             WHEN startswith({variant_type}, 'DECIMAL') THEN 'int' END"""


def scalar_text(value: str, label: str, string: str) -> str:
    """Format a scalar as text; null for arrays and objects. See ``variant_type_label`` for ``string``."""
    return f"""
        CASE WHEN {label} IN ('int', 'float') THEN coalesce(replace({string}, '{NUMBER_MARKER}', ''), to_json({value}))
             WHEN {label} = 'str' THEN {string}
             WHEN {label} = 'bool' THEN IF(to_json({value}) = 'true', 'True', 'False')
             WHEN {label} = 'NoneType' THEN 'None' END"""


def value_text(value: str) -> str:
    """Format any value as text: unquoted strings, ``True``, ``False``, ``None``, and compact JSON for containers."""
    return f"coalesce({as_text(value)}, 'None')"


def as_text(value: str) -> str:
    """Format like ``value_text``, but return null for a JSON null or a missing value."""
    return f"""
        CASE WHEN {is_dict(value)} OR {is_list(value)} THEN {_compact_json(value)}
             WHEN schema_of_variant({value}) = 'BOOLEAN' THEN initcap(to_json({value}))
             ELSE replace(CAST({value} AS string), '{NUMBER_MARKER}', '') END"""


def as_bigint(value: str) -> str:
    """Return a JSON integer that fits in 64 bits, else null. A plain cast would also accept ``"12"`` and ``true``."""
    return f"try_cast(to_json({value}) AS bigint)"


def as_double(value: str) -> str:
    """Convert a JSON number to the nearest double; null for other types."""
    return f"IF({type_label(value)} IN ('int', 'float'), CAST({as_text(value)} AS double), NULL)"


def as_boolean(value: str) -> str:
    """Return a JSON boolean, else null. A plain cast would also accept ``1`` and ``"yes"``."""
    return f"CASE to_json({value}) WHEN 'false' THEN false WHEN 'true' THEN true END"


def member_path(parent: str, key: str) -> str:
    """Build the path of an object member. Keys are not escaped, so a path such as ``a.b`` is ambiguous."""
    return f"IF({parent} = '', {key}, concat({parent}, '.', {key}))"


def element_path(parent: str) -> str:
    """Build the path shared by all elements of an array."""
    return f"concat({parent}, '[]')"


def _compact_json(value: str) -> str:
    """Serialize to compact JSON with keys in code point order and lowercase hex escapes."""
    # VARIANT sorts keys by UTF-16 code unit, which puts U+E000 to U+FFFF after emoji. Prefixing those characters
    # with U+D7FF and reparsing restores code point order. ASCII text needs neither reordering nor marker removal.
    # Values that the parser rejects came from ``json_scan``, which already sorts keys by code point.
    prefixed = "regexp_replace(printed, '[\ud7ff\ue000-\uffff]', '\ud7ff$0')"
    sorted_json = f"coalesce(regexp_replace(to_json(try_parse_json({prefixed})), '\ud7ff(.)', '$1'), printed)"
    unmarked = f"""regexp_replace({sorted_json}, '"{NUMBER_MARKER}([^"]*)"', '$1')"""
    is_ascii = "octet_length(printed) = length(printed)"
    serialized = let(
        "printed", f"CAST({value} AS string)", f"IF({is_ascii}, printed, {unmarked})"
    )

    segments = r"regexp_extract_all(json, r'\\u00..|\\.|[^\\]+', 0)"
    lowercased = rf"array_join(transform({segments}, piece -> IF(piece RLIKE r'^\\u', lower(piece), piece)), '')"
    return let("json", serialized, rf"IF(contains(json, r'\u00'), {lowercased}, json)")
