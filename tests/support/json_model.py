"""Pure Python reference implementation of the JSON document rules, applied to one value at a time."""

import json
import re
from collections import deque
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType


class UnusableDocumentError(Exception):
    """Raised for a rejected document, with the rejection reason as its message."""


def load(content: bytes):
    def reject_constant(constant):
        raise UnusableDocumentError("bad_json")

    try:
        return json.loads(content.decode("utf-8"), parse_constant=reject_constant)
    except UnicodeDecodeError as error:
        raise UnusableDocumentError("bad_encoding") from error
    except json.JSONDecodeError as error:
        raise UnusableDocumentError("bad_json") from error


def label(value) -> str:
    return type(value).__name__


def compact(value) -> str:
    match value:
        case dict():
            return (
                "{"
                + ",".join(
                    f"{compact(key)}:{compact(value[key])}" for key in sorted(value)
                )
                + "}"
            )
        case list():
            return "[" + ",".join(map(compact, value)) + "]"
        case float():
            fixed_point = format(Decimal(repr(value)), "f")
            return fixed_point if "." in fixed_point else f"{fixed_point}.0"
    return json.dumps(value, ensure_ascii=False)


def text(value) -> str:
    return compact(value) if isinstance(value, dict | list | float) else str(value)


def format_example(value) -> str:
    return {dict: lambda: "{...}", list: lambda: f"[{len(value)} items]"}.get(
        type(value), lambda: text(value)
    )()


def children(path: str, value) -> list[tuple]:
    """Return the path, key or index, and value of each direct child of ``value``."""
    if isinstance(value, dict):
        return [
            (".".join([path, key]) if path else key, key, child)
            for key, child in value.items()
        ]
    return (
        [(path + "[]", *item) for item in enumerate(value)]
        if isinstance(value, list)
        else []
    )


def nodes(document, depth: float = 10, first_only: bool = False):
    """Yield the path, level and value of each node below the root, in breadth-first order."""
    queue = deque([("", 0, document)])
    while queue and queue[0][1] < depth:
        path, level, value = queue.popleft()
        for child_path, segment, child in children(path, value):
            if not first_only or segment == 0 or isinstance(segment, str):
                queue.append((child_path, level + 1, child))
                yield queue[-1]


def matches_type(value, data_type) -> bool:
    python_types = {
        StructType: dict,
        ArrayType: list,
        StringType: str,
        LongType: int,
        BooleanType: bool,
    }
    return type(value) is python_types[type(data_type)] and (
        type(value) is not int or -(2**63) <= value < 2**63
    )


def coerce_to_type(value, data_type):
    if not matches_type(value, data_type):
        return text(value) if data_type == StringType() and value is not None else None
    if isinstance(value, dict):
        return {
            field.name: coerce_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    return (
        [coerce_to_type(item, data_type.elementType) for item in value]
        if isinstance(value, list)
        else value
    )


def parse_file_date(file_path: str) -> datetime | None:
    stem = file_path.split("/")[1].replace(".run", "")
    if re.fullmatch("[-+]?[0-9]+", stem) and -62135596800 <= int(stem) <= 253402300799:
        return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=int(stem))
    return None


def final_state(run: dict) -> dict:
    match run.get("map_point_history"):
        case [*_, [*_, {"player_stats": [dict() as state, *_]}]]:
            return state
        case [*_, [*_, dict() as point]] if not point.get("player_stats"):
            return {}
        case [*_, [*_, _]]:
            raise UnusableDocumentError("bad_history")
        case history if history and not isinstance(history, list | str):
            raise UnusableDocumentError("bad_history")
    return {}


def summarize_run_file(file: dict) -> dict:
    """Return the summary row for a run file, or raise ``UnusableDocumentError`` if the file is rejected."""
    run = load(file["raw_bytes"])
    date = parse_file_date(file["file_path"])
    if date is None:
        raise UnusableDocumentError("bad_name")
    if not isinstance(run, dict):
        raise UnusableDocumentError("bad_root")
    state = final_state(run)
    if not isinstance(run.get("acts", ""), str | list | dict):
        raise UnusableDocumentError("bad_acts")
    return {
        "file_path": file["file_path"],
        "file": file["file_path"].split("/")[1],
        "date": date,
        "ascension": coerce_to_type(run.get("ascension"), LongType()),
        "game_mode": coerce_to_type(run.get("game_mode"), StringType()),
        "killed_by": coerce_to_type(run.get("killed_by_encounter"), StringType()),
        "acts_completed": len(run.get("acts", "")),
        "last_gold": coerce_to_type(state.get("current_gold"), LongType()),
    }
