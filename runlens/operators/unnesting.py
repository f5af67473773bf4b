"""Normalize arbitrary JSON documents into linked flat tables: one for the roots and one for each list path.

Each row stores its value with nested lists emptied, so the rows together represent each document exactly once.
Files are unnested independently, with no shuffle and no depth limit.
"""

import hashlib
import json
import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import suppress
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from runlens.functions.json_scan import fold_json
from runlens.functions.sql import exprs

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_COLUMNS = (
    "file_path",
    "pointer",
    "parent_pointer",
    "table_path",
    "position",
    "type",
    "content",
)

_ROW_SCHEMA = pa.schema(
    dict.fromkeys(ROW_COLUMNS, pa.string())
    | {
        "position": pa.int32(),
        "cells": pa.map_(pa.string(), pa.string()),
        "table_key": pa.string(),
    }
)
_BYTES_PER_BATCH = 512 * 1024
# Objects nested deeper within their row are flattened iteratively.
_RECURSION_DEPTH = 16
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_SURROGATE_ESCAPE = re.compile(rb"\\u[dD][89a-fA-F]")
_encode_json_string = json.encoder.encode_basestring


class _JsonScalar(NamedTuple):
    """A scalar's type label, its JSON text, and the Spark type that stores it losslessly."""

    label: str
    json: str
    data_type: str


class _RawNumber(str):
    """A JSON number preserved as its source text."""


def unnest_documents(files: DataFrame) -> DataFrame:
    """Return a row of ``ROW_COLUMNS`` for each document root and each nested list element.

    ``pointer`` is the value's JSON pointer, and ``parent_pointer`` is that of the nearest enclosing row. ``cells``
    holds the row's scalars as strings, each keyed by a JSON list of its key path followed by its Spark type.
    ``table_key`` is the ``digest`` of ``table_path``. A file that cannot be parsed produces one row with only
    ``file_path`` set.
    """

    def unnest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for file_path, content in zip(
                batch["file_path"].to_pylist(), batch["raw_bytes"], strict=True
            ):
                buffer.append((file_path, content.as_py() or b""))
                buffer_size += len(file_path or "") + len(buffer[-1][1])
                if buffer_size >= _BYTES_PER_BATCH:
                    yield _unnest_batch(buffer)
                    buffer, buffer_size = [], 0
        if buffer:
            yield _unnest_batch(buffer)

    return files.select("file_path", "raw_bytes").mapInArrow(
        unnest_partition, from_arrow_schema(_ROW_SCHEMA)
    )


def digest(table_path: str) -> str:
    """Return the MD5 hex digest of a table path, for use as a short storage key."""
    return hashlib.md5(table_path.encode(), usedforsecurity=False).hexdigest()


def safe_name_sql(name_sql: str) -> str:
    """Build SQL for a readable name that is safe in file systems and tables, with a hash suffix to avoid collisions."""
    slug_sql = f"right(trim(BOTH '_' FROM regexp_replace(lower({name_sql}), '[^a-z0-9]+', '_')), 60)"
    return f"concat(coalesce(nullif({slug_sql}, ''), 'root'), '_', left(md5({name_sql}), 12))"


def build_column_catalog(unnested: DataFrame) -> DataFrame:
    """List each ``column`` of each table with its key path (``keys``), ``data_type`` and value count (``values``).

    Rows without any scalars are counted under a null column.
    """
    cells = unnested.selectExpr("table_path", "explode_outer(map_keys(cells)) AS cell")
    cell_counts = cells.groupBy("table_path", "cell").agg(
        *exprs("count(*) AS `values`")
    )
    return cell_counts.withColumn(
        "steps", F.from_json("cell", "array<string>")
    ).selectExpr(
        f"{safe_name_sql('table_path')} AS table",
        "table_path",
        f"{safe_name_sql('cell')} AS column",
        "slice(steps, 1, size(steps) - 1) AS keys",
        "element_at(steps, -1) AS data_type",
        "`values`",
        "cell",
    )


def _unnest_batch(files: list[tuple[str, bytes]]) -> pa.RecordBatch:
    """Unnest a batch of files, table by table. Each root is treated as a single-element list with no pointer."""
    builder, invalid_files = _RowBatchBuilder(), []
    for file_path, content in files:
        try:
            builder.pending[""].append(([_parse_json(content)], file_path, None, None))
        except ValueError:
            invalid_files.append({"file_path": file_path})
    while builder.pending:
        builder.add_rows(*builder.pending.popitem())
    return pa.concat_batches(
        [builder.rows(), pa.RecordBatch.from_pylist(invalid_files, _ROW_SCHEMA)]
    )


class _Place(dict):
    """An object's location within a table's rows. Caches each key's JSON prefix, cell names and child location."""

    def __init__(self, path: str, pointer: str = "", keys: str = "[", depth: int = 0):
        self.path = path
        self.pointer = pointer
        self.keys = keys
        self.depth = depth

    def __missing__(self, key: str) -> tuple[str, str, str, str, "_Place"]:
        child = _Place(
            *_get_member_location(self.path, self.pointer, self.keys, key),
            self.depth + 1,
        )
        cell_names = (
            f'{child.keys}"{data_type}"]'
            for data_type in ("string", "bigint", "boolean")
        )
        return self.setdefault(
            key, (f"{_encode_json_string(key)}:", *cell_names, child)
        )


class _RowBatchBuilder:
    """Buffers rows in columnar form. Values shared by a list's elements are stored once and expanded by Arrow.

    ``pending`` maps each table path to its unprocessed lists, as (elements, file path, pointer, parent pointer).
    """

    def __init__(self):
        self.pending = defaultdict(list)
        self._lists = []
        self._types = []
        self._contents = []
        self._cell_names = []
        self._cell_texts = []
        self._cell_bounds = [0]

    def add_rows(self, table_path: str, lists: list[tuple]) -> None:
        """Add a row for every element of ``lists`` and queue any nested lists in ``pending``."""
        location = _Place(table_path)
        table_key = digest(table_path)
        types = self._types
        contents = self._contents
        cell_names = self._cell_names
        offsets = self._cell_bounds
        for elements, file_path, list_pointer, parent_pointer in lists:
            self._lists.append(
                (
                    len(elements),
                    file_path,
                    list_pointer,
                    parent_pointer,
                    table_path,
                    table_key,
                )
            )
            for position, value in enumerate(elements):
                pointer = "" if list_pointer is None else f"{list_pointer}/{position}"
                if type(value) is dict:
                    label = "dict"
                    content = self._object(value, location, file_path, pointer)
                elif type(value) is str:
                    label, content = "str", value
                    cell_names.append('["string"]')
                    self._cell_texts.append(value)
                else:
                    label = (
                        "list" if type(value) is list else _to_json_scalar(value).label
                    )
                    text = self._any_value(value, location, file_path, pointer)
                    content = str(value) if label in ("bool", "NoneType") else text
                types.append(label)
                contents.append(content)
                offsets.append(len(cell_names))

    def rows(self) -> pa.RecordBatch:
        """Build a record batch from all rows added so far."""
        if not self._lists:
            return pa.RecordBatch.from_pylist([], _ROW_SCHEMA)
        sizes, *shared_columns = zip(*self._lists, strict=True)
        list_ids = np.repeat(np.arange(len(sizes)), sizes)
        files, list_pointers, parents, paths, table_keys = (
            _strings(col).take(list_ids) for col in shared_columns
        )
        is_root = list_pointers.is_null().to_numpy(zero_copy_only=False)
        positions = pa.array(
            np.arange(len(list_ids)) - (np.cumsum(sizes) - sizes)[list_ids],
            pa.int32(),
            mask=is_root,
        )
        pointers = pc.binary_join_element_wise(
            list_pointers, positions.cast(pa.string()), "/"
        ).fill_null("")
        cells = pa.MapArray.from_arrays(
            self._cell_bounds, _strings(self._cell_names), _strings(self._cell_texts)
        )
        values = _strings(self._types), _strings(self._contents), cells
        return pa.record_batch(
            [files, pointers, parents, paths, positions, *values, table_keys],
            schema=_ROW_SCHEMA,
        )

    def _object(
        self, value: dict, location: _Place, file_path: str, row_pointer: str
    ) -> str:
        """Flatten an object. Equivalent to ``_any_value``, but several times faster for common member types."""
        json_parts = []
        cell_names = self._cell_names
        cell_texts = self._cell_texts
        for key in sorted(value):
            member = value[key]
            member_type = type(member)
            key_prefix, string_cell, bigint_cell, boolean_cell, child = location[key]
            if member_type is str:
                cell_names.append(string_cell)
                cell_texts.append(member)
                text = _encode_json_string(member)
            elif member_type is int and -(2**63) <= member < 2**63:
                cell_names.append(bigint_cell)
                cell_texts.append(text := str(member))
            elif member_type is bool:
                cell_names.append(boolean_cell)
                cell_texts.append(text := "true" if member else "false")
            elif member_type is list:
                if member:
                    self.pending[f"{child.path}[]"].append(
                        (member, file_path, row_pointer + child.pointer, row_pointer)
                    )
                text = "[]"
            elif member_type is dict and child.depth < _RECURSION_DEPTH:
                text = self._object(member, child, file_path, row_pointer)
            else:
                text = self._any_value(member, child, file_path, row_pointer)
            json_parts.append(key_prefix + text)
        return f"{{{','.join(json_parts)}}}"

    def _any_value(
        self, value: object, location: _Place, file_path: str, row_pointer: str
    ) -> str:
        """Add a value's cells to the row at ``row_pointer`` and queue its lists; return its JSON with lists emptied."""
        json_parts = []
        stack = [("", value, location.path, location.pointer, location.keys)]
        while stack:
            if (entry := stack.pop()) == "}":
                json_parts.append("}")
                continue
            prefix, value, path, pointer, keys = entry
            if isinstance(value, dict):
                json_parts.append(f"{prefix}{{")
                stack.append("}")
                for index, key in reversed(list(enumerate(sorted(value)))):
                    key_prefix = f"{',' if index else ''}{_encode_json_string(key)}:"
                    stack.append(
                        (
                            key_prefix,
                            value[key],
                            *_get_member_location(path, pointer, keys, key),
                        )
                    )
            elif isinstance(value, list):
                json_parts.append(f"{prefix}[]")
                self.pending[f"{path}[]"].append(
                    (value, file_path, row_pointer + pointer, row_pointer)
                )
            else:
                label, text, data_type = _to_json_scalar(value)
                json_parts.append(prefix + text)
                if value is not None:
                    self._cell_names.append(f'{keys}"{data_type}"]')
                    self._cell_texts.append(value if label == "str" else text)
        return "".join(json_parts)


def _get_member_location(
    path: str, pointer: str, keys: str, key: str
) -> tuple[str, str, str]:
    """Return an object member's path, JSON pointer and JSON key list, without the list's closing bracket."""
    escaped_key = key.replace("~", "~0").replace("/", "~1")
    return (
        f"{path}.{key}" if path else key,
        f"{pointer}/{escaped_key}",
        f"{keys}{_encode_json_string(key)},",
    )


def _strings(values: Sequence[str | None]) -> pa.Array:
    return pa.array(values, pa.string())


def _to_json_scalar(value: object) -> _JsonScalar:
    if value is None:
        return _JsonScalar("NoneType", "null", "void")
    if isinstance(value, bool):
        return _JsonScalar("bool", str(value).lower(), "boolean")
    if type(value) is str:
        return _JsonScalar("str", _encode_json_string(value), "string")
    value = str(value)
    if value.lstrip("-").isdigit():
        fits_bigint = len(value) <= 20 and -(2**63) <= int(value) < 2**63
        return _JsonScalar(
            "int",
            "0" if value == "-0" else value,
            "bigint" if fits_bigint else "string",
        )
    formatted = format(Decimal(repr(float(value))), "f").replace("Infinity", "inf")
    return _JsonScalar(
        "float",
        formatted if "." in formatted or "inf" in formatted else f"{formatted}.0",
        "double",
    )


def _parse_json(content: bytes) -> object:
    """Parse strict JSON, replacing lone surrogates with ``?``. The standard library parser handles most files."""

    def sanitize(value: object) -> object:
        if isinstance(value, dict):
            return {
                _LONE_SURROGATE.sub("?", key): member for key, member in value.items()
            }
        return _LONE_SURROGATE.sub("?", value) if type(value) is str else value

    decoder = json.JSONDecoder(
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=_reject_json_constant,
    )
    if not _SURROGATE_ESCAPE.search(content):
        # Native int parsing is fastest, but Python rejects integers with thousands of digits.
        with suppress(RecursionError, ValueError):
            return json.loads(
                content.decode(),
                parse_float=_RawNumber,
                parse_constant=_reject_json_constant,
            )
        with suppress(RecursionError):
            return decoder.decode(content.decode())
    return fold_json(
        content, lambda token: sanitize(decoder.decode(token.decode())), sanitize
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)
