"""Spans that may be personal data: strict base patterns, generous proposals, and their features."""

import ipaddress
import re
from collections.abc import Iterator

from shoptrail.llm.spans import Span

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban")

# Context keywords that indicate each PII kind, and negative cues that indicate a non-PII number.
CUES = {
    "email": "mail email e-mail contact write reach courriel correo kontakt",
    "ip": "ip ipv host address client server login adresse",
    "card": "card visa mastercard amex credit debit payment karte kreditkarte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax dial telefon téléphone teléfono móvil",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer konto compte cuenta",
}
NEGATIVE_CUES = """order invoice serial version build release isbn sku part ref reference ticket
tracking total price amount population timestamp date pages section commit batch score scores points
result results values sizes dimensions votes"""

# Consume the local part even when no domain follows, to avoid rescanning the same characters.
_BASE_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_BASE_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_BASE_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_BASE_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT = re.compile("[0-9]")
_DIGITS = re.compile("[0-9]+")
_DOT = r"(?:\.| ?[\[({] ?dot ?[\])}] ?| dot )"
_AT_SIGN = re.compile(r"@|[\[({] ?(?:at|AT) ?[\])}]")
_EMAIL = re.compile(
    rf"(?<![\w.%+-])\w[\w.%+-]{{0,63}}(?:(?!\.){_DOT}\w{{1,32}}){{0,3}}"
    rf"(?: ?@ ?| ?[\[({{] ?at ?[\])}}] ?| at )(?:[\w-]{{1,63}}{_DOT}){{1,8}}[^\W\d_]{{2,24}}\b",
    re.IGNORECASE,
)
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_NUMBER = re.compile(
    r"(?=[0-9(+])\(?\+?[0-9]+(?:(?:[./-]|\)[.-]?|[.-]?\()[0-9]+)*(?:\)(?= [0-9]))?"
)
_DATE = re.compile(
    r"(?:19|20)\d\d([./-])[01]?\d\1[0-3]?\d\b|\b[0-3]?\d([./-])[0-3]?\d\2(?:19|20)\d\d"
)
_SSN = re.compile(r"(?!000|666|9)\d{3}([ -]?)(?!00)\d\d\1(?!0000)\d{4}")
_NORTH_AMERICAN_PHONE = re.compile(
    r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}"
)
_WORD = re.compile(r"[^\W\d]+")

_CUE_SETS = {kind: frozenset(words.split()) for kind, words in CUES.items()}
_NEGATIVE_CUE_SET = frozenset(NEGATIVE_CUES.split())
_DIGIT_COUNTS = {"card": range(12, 20), "phone": range(7, 16), "ssn": range(9, 10)}
_MAX_NUMBERS_IN_SPAN = 6
_CONTEXT_CHARS = 40


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return "".join(_DIGITS.findall(text))


def passes_luhn(digits: str) -> bool:
    """Return whether a card number passes the Luhn check."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_checksum(iban: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(
        octet.isdigit() and len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def find_base_spans(text: str) -> list[Span]:
    """Match each base pattern left to right. Matches that fail validation are not retried."""
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span())
            for match in _BASE_EMAIL.finditer(text)
            if match[1]
        ]
    if _DIGIT.search(text):
        spans += [
            Span("ip", *m.span())
            for m in _BASE_IP.finditer(text)
            if _is_ipv4_address(m[0])
        ]
        for match in _BASE_CARD.finditer(text):
            if 12 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(
                digits
            ):
                spans.append(Span("card", *match.span()))
        for match in _BASE_PHONE.finditer(text):
            if 9 <= len(extract_digits(match[0])) <= 15:
                spans.append(Span("phone", *match.span()))
    return spans


def generate_candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Everything that could be personal data, as ``(kind, start, end)``. Many of them overlap."""
    if _AT_SIGN.search(text) or " dot " in text or " DOT " in text:
        yield from (("email", *match.span()) for match in _EMAIL.finditer(text))
    if not _DIGIT.search(text):
        return
    if ":" in text:
        yield from (("ip", *match.span()) for match in _IPV6.finditer(text))
    for match in _IBAN.finditer(text):
        ends = [
            pos for pos in range(match.start() + 15, match.end()) if text[pos] == " "
        ]
        yield from (("iban", match.start(), end) for end in [*ends, match.end()])

    # Adjacent numbers may form one value or several, so consider every short consecutive group.
    window, prev_end = [], 0
    for number in _NUMBER.finditer(text):
        start, end = number.span()
        is_adjacent = (
            start == prev_end + 1 and text[prev_end] == " " and "+" not in number[0]
        )
        n_new_digits = len(extract_digits(number[0]))
        window = (
            [*window[1 - _MAX_NUMBERS_IN_SPAN :], (start, 0)]
            if is_adjacent
            else [(start, 0)]
        )
        window, prev_end = [
            (pos, n_digits + n_new_digits) for pos, n_digits in window
        ], end
        if number[0].count(".") == 3:
            yield "ip", start, end
        for pos, n_digits in window:
            yield from (
                (kind, pos, end)
                for kind, allowed in _DIGIT_COUNTS.items()
                if n_digits in allowed
            )


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    """Return whether a value passes the checksum or format rules for its kind."""
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(value))
        except ValueError:
            return False
    if kind == "email":
        return " at " not in value.lower() or " dot " in value.lower()
    if kind == "card":
        return passes_luhn(digits)
    if kind == "iban":
        return iban_checksum(value) == 1
    return bool((_SSN if kind == "ssn" else _NORTH_AMERICAN_PHONE).fullmatch(value))


def extract_span_features(text: str, kind: str, start: int, end: int) -> tuple:
    """Return numeric features describing a candidate's format and surrounding context."""
    value = text[start:end]
    before = text[max(0, start - _CONTEXT_CHARS) : start]
    after = text[end : end + 3]
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    group_lengths = [len(group) for group in groups] or [0]
    context_words = _WORD.findall(_DIGITS.split(before)[-1].lower())[::-1]

    def distance_to(cues: frozenset[str]) -> int:
        return next(
            (i for i, word in enumerate(context_words) if word in cues), _CONTEXT_CHARS
        )

    return (
        *(kind == known_kind for known_kind in KINDS),
        _is_well_formed(kind, value, digits),
        len(value),
        len(digits),
        len(groups),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        min(group_lengths),
        int(digits[0]) if digits else -1,
        *map(value.count, "+.- /:@("),
        value.count("(") == value.count(")"),
        sum(separator in value for separator in ".- /"),
        bool(_DATE.search(value)),
        before[-1:].isalnum() or before[-1:] in ("#", "_", "-", "/"),
        after[:1].isalnum() or after[:1] in ("%", "_", ":"),
        before[-2:-1].isdigit() or before[-2:] == ") ",
        after[1:2].isdigit(),
        any(currency in before[-2:] + after for currency in "$€£"),
        distance_to(_CUE_SETS[kind]),
        distance_to(_NEGATIVE_CUE_SET),
    )
