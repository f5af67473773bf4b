"""Extract assignments from source code and configuration, and propagate constants through references.

A single lexer handles many languages because corpus documents are not labelled by language. It finds an
assignment *target*, then reads the terms of its value: quoted or unquoted literals, and references to other names.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
_TYPE = r"(?::[ \t]*+&?[A-Za-z_][\w\[\]<>]*+[ \t]++(?==))?"
_TARGET = re.compile(
    rf"""
      \b(?:name|key)=["'](?P<attribute>{_NAME})["']\s++value=                   # <add key="name" value=...>
    | \b(?i:name|key)["']?:[ \t]*+["']?(?P<entry>{_NAME})["']?,?\s*+            # name: NAME, value: ...
      ["']?(?i:value)["']?:[ \t]*+
    | (?<=:[ ])&(?P<anchor>{_NAME})[ ]++                                        # key: &name ...
    | \b(?:set|with)(?P<setter>[A-Z_]\w*+)\([ \t]*+                             # setName(...)
      (?!["']{_NAME}["'][ \t]*+,)
    | <(?P<element>{_NAME})>(?=[^<>]++</)\s*+                                   # <name>...</name>
    | (?:\#define|\bENV)[ \t]++(?P<directive>{_NAME})[ \t]++                    # #define NAME ...
    | (?<!\S)--(?P<option>{_NAME})(?:=|[ ](?!-))                                # --name ...
    | \([ \t]*+["'](?P<argument>{_NAME})["'][ \t]*+,[ \t]*+                     # set("name", ...)
    | (?<![\w.-])[.-]?(?P<variable>{_NAME})["']?\]?[ \t]*+{_TYPE}               # name = ..., "name": ...
      (?::=|=>|<-|\+?=(?!=)|:(?![:/]))[ \t]*+(?:\(\s*+(?=["']))?
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
      [rbfu@]{0,2}(?:
          "{3}(?P<triple>(?s:.*?))"{3}
        | '{3}(?P<triple_single>(?s:.*?))'{3}
        | "(?P<double>(?:[^"\\\n]|\\.)*+)"
        | '(?P<single>(?:[^'\\\n]|\\.)*+)'
        | `(?P<backtick>[^`]*+)`
      )
    | (?P<bare>(?:(?<=:[ ])&)?(?:\$\{[\w.-]++\}|[^\s"'`,;&<>(){}\[\]])++)(?P<call>[(\[])?
    """,
    re.VERBOSE,
)
# Matches the start of a call that evaluates to the quoted literal after it: a conversion, or a lookup with a default.
_WRAPPER = re.compile(
    rf"""
    (?:new[ ]++|\[\]|\w{{1,20}}+\.)?
    (?:
        (?:String(?:::from)?|str|bytes?|Secret(?:Str|Bytes)?|b64decode|atob|Buffer\.from)\(
      | (?:getenv|environ\.get|ENV\.fetch|getProperty|env)\(\s*+["']{_NAME}["']\s*+,
    )\s*+(?=b?["'])
    """,
    re.VERBOSE | re.ASCII,
)
# Matches a YAML block scalar.
_BLOCK = re.compile(
    r"[|>][+-]?[ \t]*+\r?\n(?P<indent> ++)(?P<lines>[^\r\n]++(?:[\r\n]++(?P=indent)[^\r\n]++)*+)"
)
_CONCAT_OPERATOR = re.compile(
    r"[ \t]*+(?:\+|\|\|)\s*+|[ \t]++\.\.?\s++|[ \t]++(?=[\"'])"
)
_REFERENCE = re.compile(rf"\$?\{{\s*+({_NAME})\s*+\}}|\$([A-Za-z_]\w*+)")


class Term(NamedTuple):
    """The text span of one part of a value. An unquoted term may be an identifier rather than a literal."""

    start: int
    end: int
    is_quoted: bool


class Assignment(NamedTuple):
    name: str
    terms: tuple[Term, ...]


class Literal(NamedTuple):
    """A term with literal content. ``propagated`` is true if it was reached through a reference to another name."""

    term: Term
    propagated: bool


def lex_assignments(text: str) -> list[Assignment]:
    """Return all assignments with at least one term, in order, including those nested in quoted values."""
    assignments, consumed_end, block_end = [], 0, 0
    for target in _TARGET.finditer(text):
        if target.end() < consumed_end:
            continue
        if target.end() >= block_end and (block := _BLOCK.match(text, target.end())):
            assignments.append(
                Assignment(
                    target[target.lastgroup],
                    (Term(*block.span("lines"), is_quoted=True),),
                )
            )
            block_end = block.end()
            continue
        terms = []
        position = (_WRAPPER.match(text, target.end()) or target).end()
        while term := _TERM.match(text, position):
            if term["bare"] or terms:
                consumed_end = term.end()
            if term["call"]:
                break
            terms.append(Term(*term.span(term.lastgroup), is_quoted=not term["bare"]))
            # A YAML anchor refers to the value after it, which is lexed as a separate assignment to the anchor.
            if term[0].startswith("&") or not (
                concat_op := _CONCAT_OPERATOR.match(text, term.end())
            ):
                break
            position = concat_op.end()
        if terms:
            assignments.append(Assignment(target[target.lastgroup], tuple(terms)))
    return assignments


class ConstantResolver:
    """Resolves references between the assignments in a single document."""

    def __init__(self, text: str, assignments: list[Assignment]):
        self._text, self._assignments = text, assignments
        self._definitions = defaultdict(list)
        self._visited = set()
        for index, assignment in enumerate(assignments):
            self._definitions[assignment.name].append(index)

    def literals_of(self, index: int) -> Iterator[Literal]:
        """Yield the literals that make up an assignment's value, skipping those yielded by earlier calls."""
        pending = [index]
        while pending:
            current = pending.pop()
            if current in self._visited:
                continue
            self._visited.add(current)
            for term in self._assignments[current].terms:
                lexeme = self._text[term.start : term.end]
                if (
                    not term.is_quoted
                    and (definition := self._definition(lexeme.lstrip("&*"), current))
                    is not None
                ):
                    pending.append(definition)
                    continue
                names = (
                    reference[1] or reference[2]
                    for reference in _REFERENCE.finditer(lexeme)
                )
                definitions = (self._definition(name, current) for name in names)
                pending.extend(
                    definition for definition in definitions if definition is not None
                )
                if _REFERENCE.sub("", lexeme).strip("{} "):
                    yield Literal(term, propagated=current != index)

    def _definition(self, name: str, usage_index: int) -> int | None:
        """Return the index of the last assignment to ``name`` before ``usage_index``, or else the first after it."""
        indices = self._definitions.get(name) or self._definitions.get(
            name.rpartition(".")[2]
        )
        if not indices:
            return None
        definition_index = indices[max(bisect_left(indices, usage_index) - 1, 0)]
        return None if definition_index == usage_index else definition_index
