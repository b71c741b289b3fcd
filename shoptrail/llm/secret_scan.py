"""Detect hardcoded credentials from the names they are assigned to.

A lexer extracts name-value pairs from assignments in source code, shell scripts, JSON, YAML, INI
and XML. It also handles calls like ``setProperty(name, value)`` and name-value records. Constants
are propagated across assignments, so a literal is scored against every name it flows into, even if
it was first assigned to a non-sensitive one.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shoptrail.llm.spans import MASK, Span, with_spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")
MIN_SCORE = 0.5

# Confidence that a name ending in one of these words holds a credential.
SENSITIVE_NAMES = {
    1.0: "password passwd passphrase secret apikey accesskey secretkey privatekey authtoken",
    0.9: "pwd token credential credentials authorization bearer signingkey encryptionkey masterkey",
    0.7: "pass auth sessionid cookie salt dsn connectionstring licensekey",
    0.55: "key",
}
NON_SENSITIVE_NAMES = (
    "publickey pubkey primarykey foreignkey sortkey partitionkey cachekey"
)
# Suffixes that are ignored when scoring a name.
NEUTRAL_SUFFIXES = (
    "value val str string text raw hex base b prod production dev test live old new"
)
# Name suffixes of functions that take a config key followed by its value or default.
CONFIG_CALL_SUFFIXES = (
    "config default define env fetch get header option property put set"
)
# Record fields that supply the name for the "value" field that follows them.
LABEL_FIELDS = ("key", "name")

_BASE_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_BASE_VALUE_LENGTH = 12
_BASE_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}
_DIGEST_CONTEXT = re.compile(
    r"\b(?:commits?|revision|rev|blob|tree|checksum|digest|md5|sha-?\d*)"
    r"(?: id| hash)?[ :=/#\"']+\Z",
    re.IGNORECASE,
)
_CONTEXT_CHARS = 24

_ASSIGNMENT_SYNTAX = re.compile(r"""[=:<#]|--|\(["']|ENV """)
_CONFIG_CALL_LOOKBEHIND = "|".join(
    rf"(?<={suffix}\()" for suffix in CONFIG_CALL_SUFFIXES.split()
)
_ASSIGNMENT_TARGET = re.compile(
    rf"""(?<![\w.-]) (?:
          (?: \#define | ENV ) [ \t]+ (?P<macro>\w+) [ \t]+ (?![ \t=])
        | < (?P<element>[A-Za-z_][\w.-]*) >
        | -- (?P<flag>[A-Za-z][\w-]*) [ =]
        | (?P<name>[A-Za-z_][\w.-]*) ["']? \]?
          (?: (?: :[ ]?&?[A-Za-z]+ (?: \[\w+\] | \? )? | [ ]string | \[\d*\] ) (?=[ ]=[ ]) )?
          [ \t]* (?: := | => | <- | =(?![=~]) | :(?![:/]) ) [ \t]*
      )
      | \( (?i:{_CONFIG_CALL_LOOKBEHIND}) ["'] (?P<setting>[\w.-]+) ["']
        (?: , | \)[ ](?: or\b | \|\| | \?\? ) ) [ \t]* (?: default= )? (?![ \t]|\w+=)""",
    re.VERBOSE,
)
_TERM = re.compile(
    r"""  [bfru]? (?P<quote>\"{3}|'{3}) (?P<block>[\s\S]*?) (?P=quote)
        | [bfru@]? (?: "(?P<double>[^"\\\n]*(?:\\.[^"\\\n]*)*)"
                     | '(?P<single>[^'\\\n]*(?:\\.[^'\\\n]*)*)' | `(?P<template>[^`\n]*)` )
        | [|>][+-]? \r?\n (?P<indent>[ ]+)
          (?P<scalar> [\w+/.-]+ (?: \r?\n (?P=indent) [\w+/.-]+ )* ={0,2} ) (?=\r?\n|\Z)
        | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;&<>(){}\[\]]+)+)""",
    re.VERBOSE,
)
_VALUE_PREFIX = re.compile(r"(?:[(\\]\s*|(?:Basic|Bearer) +)?")
# Formats that identify a value by position: PEM blocks and passwords in URLs.
_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z ]{1,40})-----\s*([\w+/=]+(?:(?:\r?\n|\\n)[\w+/=]+)*)"
)
_URL_PASSWORD = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*(?:\+|\.\.?|\|\|)\s*|[ \t]*(?:\\\n\s*)?(?=["'])"""
)
_VARIABLE_REFERENCE = re.compile(r"\$?\{([\w.]+)\}|\$([A-Za-z_]\w*)|%\((\w+)\)s")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_IDENTIFIER = re.compile(r"[^\W\d]+(?:[.-][^\W\d]+)*[.!?:]*")
_PLACEHOLDER = re.compile(
    r"^(?:<.*>|\{\{.*\}\}|\$\{.*\}|\$[a-z_]+|\[redacted\]|none|null|true|false|undefined)$"
    r"|^your[ _-]|^[\w-]{0,10}(?:xxxx|\*\*\*\*)[x*_-]*$|^[.~]?/[a-z]+/|^\w+://[^@]*$",
    re.IGNORECASE,
)
# These keywords mark a placeholder only if the value is plain words plus an optional number.
_PLACEHOLDER_KEYWORD = re.compile(
    r"change.?me|example|placeholder|dummy", re.IGNORECASE
)
_PLAIN_WORDS = re.compile(r"[A-Za-z _.@-]+\d*!?")
# Matches values that look like a config key, column name or cache key.
_SLUG = re.compile(r"[a-z]{2,}(?:[_.:/-](?:[a-z]{2,}|v?\d{1,4}))+")
_SLUG_PLAUSIBILITY = 0.6
_WEIGHTS = {
    name: weight for weight, names in SENSITIVE_NAMES.items() for name in names.split()
}
_NON_SENSITIVE = frozenset(NON_SENSITIVE_NAMES.split())
_NEUTRAL = frozenset(NEUTRAL_SUFFIXES.split())
_SHORTEST, _CONVINCING = 6, 16


@dataclass(eq=False)
class Value:
    """A constant: either a literal at the offsets in ``place`` or a concatenation of ``parts``."""

    length: int
    alphabet: frozenset[str]
    place: tuple[int, int] | None = None
    parts: tuple["Value", ...] = ()
    is_slug: bool = False
    reported: bool = False

    @classmethod
    def literal(cls, text: str, start: int, end: int) -> "Value":
        is_slug = bool(_SLUG.fullmatch(text, start, end))
        return cls(
            end - start, frozenset(text[start:end]), (start, end), is_slug=is_slug
        )

    @classmethod
    def joined(cls, parts: list["Value"]) -> "Value":
        """Concatenate ``parts`` by reference, so repeated self-concatenation stays cheap."""
        length = min(_CONVINCING, sum(part.length for part in parts))
        alphabet = frozenset().union(*(part.alphabet for part in parts))
        is_slug = all(part.is_slug for part in parts)
        return cls(length, alphabet, parts=tuple(parts), is_slug=is_slug)

    def plausibility(self) -> float:
        """Score credential likelihood from 0 to 1, favoring long, varied values over prose."""
        if self.length < _SHORTEST or len(self.alphabet) < 4:
            return 0.0
        predicates = (
            str.islower,
            str.isupper,
            str.isdigit,
            "!#$%&*+/=?@^~".__contains__,
        )
        num_char_classes = sum(
            any(map(predicate, self.alphabet)) for predicate in predicates
        )
        score = (
            0.3
            + 0.25 * min(1, self.length / _CONVINCING)
            + 0.2 * min(num_char_classes, 2.25)
        )
        if self.is_slug:
            return min(score, _SLUG_PLAUSIBILITY)
        is_sentence = " " in self.alphabet and not any(map(str.isdigit, self.alphabet))
        return score * (0.5 if is_sentence and num_char_classes > 1 else 1)


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a name is to hold a credential.

    For example, ``apiKey2`` is sensitive but ``token_url`` is not.
    """
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    while words and words[-1] in _NEUTRAL:
        words.pop()
    suffix = "".join(words[-2:])
    if not words or suffix in _NON_SENSITIVE:
        return 0.0
    suffix_weights = [
        w for word, w in _WEIGHTS.items() if len(word) > 4 and suffix.endswith(word)
    ]
    return max([_WEIGHTS.get(words[-1], 0.0), *suffix_weights])


def find_assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Yield each assigned name with the constant part of its value."""
    for pem_match in _PEM_BLOCK.finditer(text):
        yield pem_match[1], Value.literal(text, *pem_match.span(2))
    for url_match in _URL_PASSWORD.finditer(text):
        yield "password", Value.joined(
            _resolve_interpolation(text, *url_match.span(1), {})
        )
    constants: dict[str, Value] = {}
    position, line_end, label = 0, 0, None
    while True:
        # Lex only lines that contain assignment syntax, so prose is skipped quickly.
        if position >= line_end:
            syntax_match = _ASSIGNMENT_SYNTAX.search(text, position)
            if not syntax_match:
                return
            position = max(position, text.rfind("\n", position, syntax_match.start()))
            line_end = text.find("\n", syntax_match.start()) + 1 or len(text)
        if target := _ASSIGNMENT_TARGET.search(text, position, line_end):
            name = target[target.lastgroup]
            constants[name], position = _parse_expression(text, target.end(), constants)
            yield label if label and name.lower() == "value" else name, constants[name]
            label = (
                text[target.end() : position] if name.lower() in LABEL_FIELDS else None
            )
        else:
            position = line_end


def _parse_expression(
    text: str, start: int, constants: dict[str, Value]
) -> tuple[Value, int]:
    """Parse concatenated literals and known constants; return the value and its end offset."""
    parts = []
    end = start
    position = _VALUE_PREFIX.match(text, start).end()
    while term := _TERM.match(text, position):
        end, bare_word = term.end(), term["bare"]
        if bare_word in constants:
            parts.append(constants[bare_word])
        elif not bare_word or _is_bare_literal(text, term):
            parts += _resolve_interpolation(text, *term.span(term.lastgroup), constants)
        concat_match = _CONCAT_OPERATOR.match(text, end)
        if not concat_match or bare_word and concat_match.end() == end:
            break
        position = concat_match.end()
    return Value.joined(parts), end


def _is_bare_literal(text: str, term: re.Match) -> bool:
    """Return whether an unquoted term is a literal rather than a call, a variable or prose."""
    if text.startswith(("(", "["), term.end()):
        return False
    is_delimited = text[term.end() : term.end() + 1] in " \r\n&;"
    is_setting = text[term.start() - 1] == "=" and is_delimited and "." not in term[0]
    return is_setting or not _IDENTIFIER.fullmatch(term[0])


def _resolve_interpolation(
    text: str, start: int, end: int, constants: dict[str, Value]
) -> list[Value]:
    """Split a string into the known constants it references and its non-placeholder segments."""
    parts, segments = [], []
    for reference in _VARIABLE_REFERENCE.finditer(text, start, end):
        if value := constants.get(reference[reference.lastindex]):
            parts.append(value)
            segments.append((start, reference.start()))
            start = reference.end()
    for segment_start, segment_end in [*segments, (start, end)]:
        if segment_start < segment_end and not _is_placeholder(
            text[segment_start:segment_end]
        ):
            parts.append(Value.literal(text, segment_start, segment_end))
    return parts


def _is_placeholder(value: str) -> bool:
    is_dummy_value = _PLACEHOLDER_KEYWORD.search(value) and _PLAIN_WORDS.fullmatch(
        value
    )
    return bool(is_dummy_value or _PLACEHOLDER.search(value))


def _score_pattern_match(text: str, match: re.Match) -> float:
    """Return 0 if the match is all digits or labeled as a commit or checksum, otherwise 1."""
    context = text[max(0, match.start() - _CONTEXT_CHARS) : match.start()]
    return 0.0 if match[0].isdigit() or _DIGEST_CONTEXT.search(context) else 1.0


def find_base_spans(text: str) -> list[Span]:
    """Find fixed-pattern matches: plain assignments, cloud access keys and long hex strings."""
    spans = []
    if "=" in text or ":" in text:
        matches = _BASE_ASSIGNMENT.finditer(text)
        spans += [
            Span("assign", *m.span())
            for m in matches
            if len(m[2]) >= _BASE_VALUE_LENGTH
        ]
    for kind, pattern in _BASE_PATTERNS.items():
        spans += [
            Span(kind, *m.span(), score=_score_pattern_match(text, m))
            for m in pattern.finditer(text)
        ]
    return spans


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the base spans plus any literals they don't cover that flow into a sensitive name."""
    spans = find_base_spans(text)
    covered = bytearray(len(text))
    for span in spans:
        if span.score:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
    for name, value in find_assignments(text):
        score = score_name_sensitivity(name) * value.plausibility()
        pending = [value] if score >= min_score else []
        while pending:
            part = pending.pop()
            if not part.reported:
                part.reported = True
                pending += part.parts
                if part.place and covered.find(0, *part.place) >= 0:
                    spans.append(Span("literal", *part.place, base=False, score=score))
    return spans


def scan_secrets(
    documents: DataFrame,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
    mask: str = MASK,
) -> DataFrame:
    """Add a ``spans`` column of detected secrets and a ``redacted`` column with them masked.

    A literal's score is :func:`score_name_sensitivity` of its name times the value's plausibility.
    Long numbers and labeled commit IDs are reported as hex with a score of 0, so they are not
    redacted.

    Spans are sorted by start offset, then in ``KINDS`` order, and may overlap. Null or empty text
    has no spans and is unchanged; long text is scanned in full. Rows are scanned independently,
    including duplicates. Other columns pass through unless an output column has the same name.
    Empty input produces an empty result.
    """

    def find_spans(texts: list[str]) -> list[list[Span]]:
        return [find_secrets(text, min_score) for text in texts]

    return with_spans(documents, text_col, find_spans, KINDS, mask)
