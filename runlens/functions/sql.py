"""Helpers for building SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Parse SQL expressions for methods that only accept columns, such as ``agg``."""
    return [F.expr(expression) for expression in expressions]


def quoted(name: str) -> str:
    """Quote a column or field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``.

    Spark does not apply subexpression elimination to lambdas, so an array indexed inside one would otherwise
    be recomputed for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def flat_map(array: str, function: str) -> str:
    """Apply the lambda ``function`` to each element and flatten the results, treating null arrays as empty."""
    return f"coalesce(flatten(array_compact(transform({array}, {function}))), array())"


def distinct_values(array: str) -> str:
    """Return the distinct non-null elements of an array."""
    return f"array_except({array}, array(NULL))"


def length(array: str) -> str:
    """Return the array size as a bigint, or 0 for a null array."""
    return f"CAST(coalesce(array_size({array}), 0) AS bigint)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp ``value`` between ``low`` and ``high``; null becomes ``low``."""
    return f"least(greatest({value}, {low}), {high})"


def weighted_mean(value: str, weight: str) -> str:
    """Compute the weighted mean of the non-null values, or null if there are none."""
    return f"sum(CAST({value} AS double) * {weight}) / sum({weight}) FILTER (WHERE {value} IS NOT NULL)"
