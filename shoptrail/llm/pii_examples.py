"""The labelled texts that the default detector of personal data learns from.

All of them are made up: random values in the usual formats, among look-alikes such as dates, prices
and order numbers, with and without words that announce them.
"""

import random
import re
import string

from shoptrail.llm.pii_candidates import (
    NEGATIVE_CUES,
    CUES,
    extract_digits,
    iban_checksum,
    passes_luhn,
)

# Template placeholders: # is any digit, N a digit from 2 to 9, H a hex digit, W a word, Y a year.
FORMATS = {
    "email": """W@W.com | W.W##@W.W.org | Wé@W.fr | W@Wü.de | W @ W.net | W [at] W [dot] com
        | W(at)W(dot)org | W at W dot com | W.W [at] W.edu | W dot W at W dot org""",
    "ip": """1##.#.N#.1## | N#.N#.N#.N | 2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH | 2001:HHH::HH:HHHH
        | fe80::HHHH:HHH:HHHH:HHHH | 2HHH:HHH:HHHH::H""",
    "card": """4############### | 4### #### #### #### | 5###-####-####-#### | 37## ###### #####
        | 4###.####.####.#### | 6011############ | 5###############""",
    "phone": """+1 (N##) N##-#### | +1-N##-N##-#### | (N##) N##-#### | N##-N##-#### | N##.N##.####
        | N## N## #### | 1-800-N##-#### | +44 N# #### #### | +49 N# ####### | +33 N ## ## ## ##
        | +34 N## ### ### | +N########### | 0N ## ## ## ## | 0N# #### #### | 0N##/#######
        | (0N#) ####### | (+N#) N## ### ### | (N##)N##-#### | +1 N## N## ####""",
    "ssn": "2##-N#-N### | 5##-N#-N### | 4##-#N-##N# | 1##-N#-#N## | 0N#-#N-N###",
    "iban": """DE## #### #### #### #### ## | DE#################### | GB## ABCD #### #### #### ##
        | FR## #### #### #### #### #### ### | ES## #### #### #### #### ####""",
}
# Formats that count as PII only when preceded by a context cue.
CONTEXT_DEPENDENT_FORMATS = {
    "phone": "N######### | N##-#### | 0N######### | N## ### ### | N## ## ## ##",
    "ssn": "3##N#N### | 4## N# N###",
}
HARD_NEGATIVE_FORMATS = """Y-0N-1# | 1#.0N.Y | 0N/2#/Y | Y-0N-2# 1#:3#:4# | Y-Y | Y Y Y | $N#####.##
    | N.N.##.#### | N ### ### € | N#.###### | N.###.### | 978-#-###-#####-# | 0-###-#####-#
    | 1######### | 1############ | N###### | N######## | N######### | N########## | N###############
    | N#### N#### | 4############### | #### #### #### #### | ## ## ## ## ## | N# ### N ## ####
    | N##-#### | 1#:3#:4# | #N## ###-## | AB-####-###### | N####-#### | 3##.4##.N##.N#
    | HHHHHHHH#########HHHHHHHHHH | HHHHHHHH-HHHH-####-####-############ | W at W.W | W@N.N.N
    | W::HHH | +N.## | +N###### | Y0N1#"""

_SYLLABLES = "an be co da en fi go ha in jo ka le mi no or pa re si th un ve wo".split()


def _parse_formats(formats: str) -> list[str]:
    return [entry.strip() for entry in formats.split("|")]


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice("23456789"),
        "H": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))),
        "Y": lambda: str(rng.randint(1950, 2030)),
    }
    return re.sub("[#NHWY]", lambda match: generators[match[0]](), template)


def _is_card_number(value: str) -> bool:
    return len(extract_digits(value)) >= 12 and passes_luhn(extract_digits(value))


def _generate_mention(rng: random.Random) -> tuple[str | None, str, str]:
    """Generate a random ``(kind, cue, value)`` mention. The kind is None for a hard negative."""
    kind = rng.choice([*FORMATS, "phone", "phone", "card", *[None] * 7])
    has_cue = rng.random() < 0.45
    formats = _parse_formats(FORMATS.get(kind, HARD_NEGATIVE_FORMATS))
    if has_cue and kind in CONTEXT_DEPENDENT_FORMATS:
        formats += _parse_formats(CONTEXT_DEPENDENT_FORMATS[kind])
    elif has_cue and kind is None:
        formats += ["N##-N##-####", "N## N## ####", "2##-N#-N###"]
    template = rng.choice(formats)
    value = _fill_template(template, rng)
    while kind in ("card", None) and _is_card_number(value) != (kind == "card"):
        value = _fill_template(template, rng)
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_checksum(value[:2] + '00' + value[4:]):02}{value[4:]}"
    cue = rng.choice(CUES.get(kind, NEGATIVE_CUES).split())
    separator = rng.choice([" ", ": ", " is ", " no. ", " number ", " me on "])
    return kind, cue + separator if has_cue else "", value


def generate_labelled_texts(
    seeds: range = range(2_500),
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """One made-up text per seed, with the ``(kind, start, end)`` of all personal data in it."""
    examples = []
    for rng in map(random.Random, seeds):
        text = _fill_template(rng.choice(["", "W W ", "W. "]), rng)
        spans = []
        for _ in range(3):
            kind, cue, value = _generate_mention(rng)
            text += cue + value
            if kind:
                spans.append((kind, len(text) - len(value), len(text)))
            text += _fill_template(
                rng.choice([" ", " W W W ", ", W W ", ". W ", "\n", " W "]), rng
            )
        examples.append((text, spans))
    return examples
