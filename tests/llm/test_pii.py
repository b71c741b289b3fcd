"""The scan for personal data. Every address and number in here is made up for the test."""

import hashlib
import random
import re
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoptrail.llm import queries
from shoptrail.llm.pii import default_detector, scan_personal_data, train_detector
from shoptrail.llm.pii_candidates import (
    BASE_KINDS,
    find_base_spans,
    generate_candidates,
    extract_span_features,
)
from shoptrail.llm.pii_examples import generate_labelled_texts
from tests.llm.corpus import make_documents_df
from tests.shops import make_df, collect_sorted

HELD_OUT = generate_labelled_texts(range(10_000, 10_800))


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        weighted = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return (
            12 <= len(weighted) <= 19
            and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_non_base_matches(text: str) -> list[tuple[str, str]]:
    (spans,) = default_detector().find([text])
    return sorted(
        (span.kind, text[span.start : span.end]) for span in spans if not span.base
    )


def test_base_spans_match_reference_patterns():
    rng = random.Random(1)
    tokens = [*"ab_@@.... -+(é😀", "1", "25", "0255", "256", "4111", "1.2.", "000000"]
    for text in ("".join(rng.choices(tokens, k=30)) for _ in range(4_000)):
        assert [span[:3] for span in find_base_spans(text)] == find_reference_spans(
            text
        )


def test_candidate_generation_has_high_recall():
    n_missed = sum(
        len(set(spans) - set(generate_candidates(text))) for text, spans in HELD_OUT
    )
    assert n_missed < 0.01 * sum(len(spans) for _, spans in HELD_OUT)


def test_precision_recall_and_calibration_on_held_out_candidates():
    detector = default_detector()
    rows = [
        (text, span, span in spans)
        for text, spans in HELD_OUT
        for span in generate_candidates(text)
    ]
    features = np.array(
        [extract_span_features(text, *span) for text, span, _ in rows], float
    )
    labels = np.array([row[2] for row in rows])
    probabilities = detector.model.probabilities(features)
    predictions = probabilities >= [detector.thresholds[span[0]] for _, span, _ in rows]
    assert labels[predictions].mean() > 0.95
    assert predictions[labels].mean() > 0.92
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.01)


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("Ring us on (212) 555-0187 today.", [("phone", "(212) 555-0187")]),
        ("My phone is 2125550187, thanks", [("phone", "2125550187")]),
        ("Ask jo [at] example [dot] org now", [("email", "jo [at] example [dot] org")]),
        ("Her SSN: 219-45-6789.", [("ssn", "219-45-6789")]),
        (
            "Pay DE89 3704 0044 0532 0130 00 soon",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("Seen from 2001:db8::8a:7334 twice", [("ip", "2001:db8::8a:7334")]),
        (
            "So +1 (208) 555-1177 4111111111111111 then",
            [("card", "4111111111111111"), ("phone", "+1 (208) 555-1177")],
        ),
        ("Order number 2125550187 of 2024-03-15 cost $12345.67", []),
        ("ISBN 978-3-161-48410-1, pages 1999-2004, version 10.4.3301.2", []),
        ("We met at noon.Then 7663683147833397 left at 12:30:45", []),
    ],
)
def test_detects_pii_by_format_and_context(text, wanted):
    assert find_non_base_matches(text) == wanted


def test_trains_detector_on_custom_labels_with_text_limit(spark):
    phones_only = [
        (text, [s for s in spans if s[0] == "phone"]) for text, spans in HELD_OUT
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    detector = train_detector(
        make_df(spark, schema, [*phones_only, (None, None)]), max_texts=600
    )
    (spans,) = detector.find(["call (212) 555-0187 about ssn 219-45-6789"])
    assert [span.kind for span in spans] == ["phone"]
    with pytest.raises(ValueError, match="positive and negative"):
        train_detector(make_df(spark, schema, []))


@pytest.mark.parametrize(
    "unit", ["a", "7", "1.", "+1", "a@", "a.", "(", "a dot ", "f:"]
)
def test_adversarial_texts_take_linear_time(unit):
    detector = default_detector()
    start_time = time.process_time()
    detector.find([unit * 60_000 + " @ 1"])
    assert time.process_time() - start_time < 10


def test_spans_are_redacted(spark):
    texts = ["😀 jo@example.org, 10.0.0.7 or call 212-555-0187."]
    (row,) = scan_personal_data(make_documents_df(spark, texts), mask="█").collect()
    assert [(span.kind, span.start, span.base) for span in row.spans] == [
        ("email", 2, True),
        ("ip", 18, True),
        ("phone", 35, False),
    ]
    assert row.redacted == "😀 █, █ or call █."


def test_query_reports_all_base_spans_and_does_not_flag_clean_documents(
    spark, small_shop
):
    rows = (
        pq.read_table(f"{small_shop}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    findings = collect_sorted(queries.personal_data_findings(spark, small_shop))
    for row, actual in zip(rows, findings, strict=True):
        spans = sorted(find_reference_spans(row["text"]), key=lambda span: span[1])
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        entries = [":".join(map(str, span)) for span in spans]
        digest = hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert actual[:-1] == (row["doc_id"], *counts, digest)
        assert set(entries) <= set(actual[-1].split(","))
        assert entries or "+1 (" in row["text"] or not actual[-1]


# Hand-written, unlike the detector's training examples. Pipes delimit the expected PII spans.
SENTENCES = [
    "You can reach the front desk at |(415) 555-0132| until six.",
    "Call |212 345 6789| if the parcel is late.",
    "Mein Telefon: |030/1234567|, am besten abends.",
    "Joignable au |06 12 34 56 78| en semaine.",
    "Write to |mara [at] example [dot] org| for a copy.",
    "The form lists SSN |219-45-6781| under the signature.",
    "Please pay into |DE89 3704 0044 0532 0130 00| by Friday.",
    "The request came from |2001:db8::8a:7334| overnight.",
    "Scores: 212 345 6789",
    "The results were 310 452 8871 across three counts.",
    "Order 415-555-0132 has shipped.",
    "The city had a population of 8 336 817 in 2019.",
    "Released on 2021-03-14 as version 10.2.33.4071.",
    "ISBN 978-0-306-40615-7, pages 120-1450.",
    "The file has 1048576000 bytes.",
    "Seasons 1998-2004 were the best.",
]


@pytest.mark.parametrize("sentence", SENTENCES)
def test_hand_written_sentences(sentence):
    text = sentence.replace("|", "")
    (spans,) = default_detector().find([text])
    assert [text[span.start : span.end] for span in spans] == sentence.split("|")[1::2]
