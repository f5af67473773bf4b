"""Find and redact credentials based on their format and the names they are assigned to.

Three regex patterns produce the base findings. Lexing the assignments also finds literals of any format that are
assigned to a sensitive name, directly or through constant propagation. Rows are scanned independently, without a
shuffle, and a vectorized prefilter avoids decoding texts that cannot contain a finding.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from runlens.llm.arrays import slice_batches
from runlens.llm.assignments import ConstantResolver, lex_assignments
from runlens.llm.words import sanitize_utf8

# Maps each base kind to (pattern, minimum secret length). The match is the finding; its last group is the secret.
BASE_KINDS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Confidence that a name holds a secret if it contains the keyword, as one word or two adjacent words.
_KEYWORD_SENSITIVITY = {
    **dict.fromkeys(
        (
            "password",
            "passwd",
            "passphrase",
            "secret",
            "apikey",
            "privatekey",
            "secretkey",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "accesskey",
            "signingkey",
            "encryptionkey",
            "masterkey",
            "authkey",
            "accountkey",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("pwd", "token", "credential", "credentials", "authorization"), 0.9
    ),
    **dict.fromkeys(("pass", "auth", "bearer"), 0.7),
}
# A name ending in one of these words holds metadata about a secret, not the secret itself.
_METADATA_WORDS = frozenset(
    "count dir enabled endpoint env error expires expiry field file format header hint id label len length limit "
    "message method mode name path pattern policy prompt provider regex size timeout ttl type uri url user".split()
)
_PLACEHOLDER = re.compile(
    r"(?i)none|null|true|false|undefined|required|optional|redacted|change.?me|placeholder|example|dummy"
    r"|your[\W_].*|<.*>|\[.*\]|%\(?\w+\)?[s%]|(?:os|process)\.env.*|(.)\1*+"
)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_IDENTIFIER = re.compile(r"[A-Za-z_.]+")
_SECRET_PREFILTER = (
    "(?i:"
    + "|".join("[0-9_.-]*".join(word) for word in _KEYWORD_SENSITIVITY)
    + ")|AKIA|[0-9a-f]{24}"
)
_MIN_LENGTH = 6
# Total entropy at which a value's score reaches its maximum.
_HIGH_ENTROPY_BITS = 40

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "name": pa.string(),
            "score": pa.float64(),
            "value_start": pa.int64(),
        }
    )
)


class Finding(NamedTuple):
    """A match from code point ``start`` to ``end`` (exclusive), and the name its secret is assigned to.

    The secret itself begins at ``value_start``. Only an ``assign`` finding starts earlier, at its keyword.
    """

    kind: str
    start: int
    end: int
    name: str | None
    score: float
    value_start: int


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of the findings in ``text`` ordered by start offset.

    Each finding is a struct with the fields of ``Finding``. The kinds, in tie-break order, are ``assign``,
    ``access`` and ``hex``, which score 1, then ``literal`` and ``propagated``, which score at least ``min_score``
    and are not contained in a base finding's secret. A null or empty text yields an empty array. Rows are scanned
    independently, so duplicate rows get the same findings.
    """
    secrets = _map_candidate_texts(
        lambda text: scan_text(text, min_score), _FINDINGS_TYPE
    )
    return docs.withColumn("secrets", F.coalesce(secrets, F.array()))


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", min_score: float = 0.5
) -> DataFrame:
    """Replace each secret that ``find_secrets`` detects in ``text`` with ``mask``, merging overlapping secrets.

    All rows and columns are preserved. Null texts and texts without findings are unchanged.
    """

    def redact(text: str) -> str | None:
        parts, position = [], 0
        for finding in sorted(
            scan_text(text, min_score), key=lambda finding: finding.value_start
        ):
            if finding.value_start >= position:
                parts += text[position : finding.value_start], mask
            position = max(position, finding.end)
        return "".join([*parts, text[position:]]) if parts else None

    return docs.withColumn(
        "text", F.coalesce(_map_candidate_texts(redact, pa.string()), "text")
    )


def scan_text(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return the findings in a single text, ordered by start offset."""
    base = sorted(_scan_base_patterns(text), key=lambda finding: finding.value_start)
    starts = [match.value_start for match in base]
    max_ends = [0, *accumulate((match.end for match in base), max)]
    # A default value is assigned to two names, so deduplicate by span and keep the higher score.
    findings_by_span = {
        (finding.start, finding.end): finding
        for finding in sorted(
            _scan_assignments(text), key=lambda finding: finding.score
        )
        if finding.score >= min_score
        and finding.end > max_ends[bisect_right(starts, finding.start)]
    }
    return sorted(
        [*base, *findings_by_span.values()], key=lambda finding: finding.start
    )


def name_sensitivity(name: str) -> float:
    """Return the confidence, from 0 to 1, that a variable or key with this name holds a secret."""
    parts = [part.lower() for part in _NAME_PARTS.findall(name)]
    if not parts or parts[-1] in _METADATA_WORDS:
        return 0.0
    ngrams = {*parts, *map(str.__add__, parts, parts[1:])}
    # Short keywords are not matched as suffixes, so "compass" does not match "pass".
    matched_weights = (
        weight
        for keyword, weight in _KEYWORD_SENSITIVITY.items()
        if keyword in ngrams
        or (len(keyword) > 4 and any(part.endswith(keyword) for part in parts))
    )
    return max(matched_weights, default=0.0)


def _scan_base_patterns(text: str) -> Iterator[Finding]:
    for kind, (pattern, min_length) in BASE_KINDS.items():
        for match in re.finditer(pattern, text):
            value_start = match.start(match.lastindex)
            if match.end() - value_start >= min_length:
                yield Finding(
                    kind,
                    *match.span(),
                    match[1] if kind == "assign" else None,
                    1.0,
                    value_start
                )


def _scan_assignments(text: str) -> Iterator[Finding]:
    """Score each literal using the most sensitive name it is assigned or propagated to."""
    assignments = lex_assignments(text)
    resolver = ConstantResolver(text, assignments)
    weights = {
        name: name_sensitivity(name)
        for name in {assignment.name for assignment in assignments}
    }
    targets = [
        (index, name) for index, (name, _) in enumerate(assignments) if weights[name]
    ]
    for index, name in sorted(targets, key=lambda target: -weights[target[1]]):
        literals = list(resolver.literals_of(index))
        value = "".join(text[term.start : term.end] for term, _ in literals)
        score = weights[name] * _score_secret_value(
            value, any(term.is_quoted for term, _ in literals)
        )
        for term, propagated in literals:
            yield Finding(
                "propagated" if propagated else "literal",
                term.start,
                term.end,
                name,
                score,
                term.start,
            )


def _score_secret_value(value: str, is_quoted: bool) -> float:
    """Return the confidence, from 0 to 1, that a value is a secret rather than a placeholder, variable or phrase."""
    if len(value) < _MIN_LENGTH or _PLACEHOLDER.fullmatch(value):
        return 0.0
    if not is_quoted and (
        _IDENTIFIER.fullmatch(value) or value.rstrip(".!?:").isalpha()
    ):
        return 0.3
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    return (0.5 + 0.5 * min(entropy_bits / _HIGH_ENTROPY_BITS, 1.0)) * (
        0.6 if value.count(" ") > 1 else 1.0
    )


def _map_candidate_texts(
    func: Callable[[str], object], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to each ``text`` that matches the secret prefilter, returning null for the rest."""

    @F.arrow_udf(from_arrow_type(return_type))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            is_candidate = pc.match_substring_regex(texts, _SECRET_PREFILTER).to_numpy(
                zero_copy_only=False
            )
            results = pa.array(
                [func(text) for text in texts.filter(is_candidate).to_pylist()],
                return_type,
            )
            yield results.take(
                pa.array(np.cumsum(is_candidate) - 1, mask=~is_candidate)
            )

    return scan(sanitize_utf8("text"))
