"""Tests for secret detection and redaction. All credentials here are fake."""

import hashlib
import random
import re
import time

import pyarrow.parquet as pq
import pytest

from shoptrail.llm import queries
from shoptrail.llm.secret_scan import find_base_spans, find_secrets, scan_secrets
from tests.llm.corpus import make_documents_df
from tests.shops import collect_sorted

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


def find_non_base_secrets(text: str) -> list[str]:
    return [
        text[span.start : span.end]
        for span in sorted(find_secrets(text))
        if not span.base
    ]


def test_base_spans_match_reference_patterns():
    rng = random.Random(1)
    tokens = [
        "Token",
        "api_KEY",
        "ſecret",
        " : ",
        "AKIA",
        "ABCDEFG",
        "01234567",
        *'="😀\n',
    ]
    for text in ("".join(rng.choices(tokens, k=25)) for _ in range(2_000)):
        assert [span[:3] for span in find_base_spans(text)] == find_reference_spans(
            text
        )


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ('db_pwd = "hunter2!"', ["hunter2!"]),
        ('password = "Tr0ub4dor&3example"', ["Tr0ub4dor&3example"]),
        ('passphrase = "correct-horse-battery"', ["correct-horse-battery"]),
        ('pwd = "4929175530281946"', ["4929175530281946"]),
        ("const privateKey: string = 'Zq8#mmPx-41';", ["Zq8#mmPx-41"]),
        ('{"user": "ann", "clientSecret": "k9!Lm2#vv"}', ["k9!Lm2#vv"]),
        ("database:\n  host: db1.local\n  passphrase: tr0ub4dor\n", ["tr0ub4dor"]),
        ("export SIGNING_KEY=opensesame\n", ["opensesame"]),
        ("<config><password>s3cr3t!x</password></config>", ["s3cr3t!x"]),
        ('#define WIFI_PASS "Gr33n-Tea!"', ["Gr33n-Tea!"]),
        ("mysql --user ann --password Xy7!pq2z shop", ["Xy7!pq2z"]),
        ("headers['Authorization'] = \"Bearer 9fK2.mQ7\"", ["Bearer 9fK2.mQ7"]),
        ('connect(host="db", pwd="a\\"B3#xyz")', ['a\\"B3#xyz']),
        ('a = "Zq8#"\nb = a + "mmPx41"\nc = b\nauth_token = c', ["Zq8#", "mmPx41"]),
        ('BASE=Zq8mmPx41\nDB_PASSWORD="${BASE}!x"', ["Zq8mmPx41", "!x"]),
        ('x = "Zq8#mmPx41"\nlogin(password=x)\nsecret = x', ["Zq8#mmPx41"]),
        ('credentials = (\n    "Zq8#mm" +\n    "Px41"\n)', ["Zq8#mm", "Px41"]),
        ('private_key = """Zq8#mm\nPx41"""', ["Zq8#mm\nPx41"]),
        ("url = 'postgres://ann:s3cr3tpw@db/shop'", ["s3cr3tpw"]),
        ("Authorization: Bearer eyJhbG.abc123", ["eyJhbG.abc123"]),
        ('props.setProperty("db.password", "Zq8#mmPx41");', ["Zq8#mmPx41"]),
        ("x = 'Zq8#mmPx41'\ndefine('DB_PASSWORD', x);", ["Zq8#mmPx41"]),
        ('x = os.environ.get("DB_PWD", "Zq8#mmPx41")', ["Zq8#mmPx41"]),
        ('x = os.getenv("DB_PWD") or "Zq8#mmPx41"', ["Zq8#mmPx41"]),
        ('x = config("DB_PWD", default="Zq8#mmPx41")', ["Zq8#mmPx41"]),
        ('client.get("orders", pwd="Zq8#mmPx41")', ["Zq8#mmPx41"]),
        ('<add key="ApiKey" value="Zq8#mmPx41"/>', ["Zq8#mmPx41"]),
        ("<name>db.password</name>\n<value>Zq8#mmPx41</value>", ["Zq8#mmPx41"]),
        ("- name: DB_PASSWORD\n  value: Zq8mmPx41", ["Zq8mmPx41"]),
        ("signing_key: |\n  MadeUp01\n  NotAKey=\nport: 1", ["MadeUp01\n  NotAKey="]),
        ("script: |\n  set\n  DB_PWD=Zq8mmPx41\n", ["Zq8mmPx41"]),
        ("ENV DB_PASSWORD Zq8mmPx41", ["Zq8mmPx41"]),
        ('pwd <- "Zq8#mmPx41"', ["Zq8#mmPx41"]),
        ('var pwd string = "Zq8#mmPx41"', ["Zq8#mmPx41"]),
        ('char pwd[] = "Zq8#mmPx41";', ["Zq8#mmPx41"]),
        ('pwd: Optional[str] = "Zq8#mmPx41"', ["Zq8#mmPx41"]),
        ('string pwd = @"Zq8#mmPx41";', ["Zq8#mmPx41"]),
        ("Server=db;Pwd=opensesame;Port=1", ["opensesame"]),
        (
            "-----BEGIN EC PRIVATE KEY-----\nMadeUp01\nNotAKey=\n-----END",
            ["MadeUp01\nNotAKey="],
        ),
    ],
)
def test_detects_literals_that_flow_into_sensitive_names(text, wanted):
    assert find_non_base_secrets(f"Some prose first.\n{text}") == wanted


@pytest.mark.parametrize(
    "text",
    [
        'title = "Zq8#mmPx41"',
        'token_url = "Zq8#mmPx41"',
        'monkey = "Zq8#mmPx41"',
        'x = "Zq8#mmPx41"\nx = read()\npwd = x',
        'pwd = os.environ["PWD_2"]',
        'if pwd == "Zq8#mmPx41":',
        'pwd = "${UNSET_PWD_2}"',
        'pwd = "changeme123"',
        'pwd = "my-example-pwd"',
        'pwd = "sk-xxxxxxxx"',
        'key = "user_profile_2020"',
        'rename("password", "password_hash2")',
        'x = os.getenv("DB_PWD", None)',
        '<add key="Theme" value="Zq8#mmPx41"/>',
        "- name: DB_PASSWORD\n- name: BUILD\n  value: Zq8mmPx41",
        'pwd = "Enter it below"',
        "-----BEGIN CERTIFICATE-----\nMadeUp01\n-----END CERTIFICATE-----",
        "-----BEGIN PUBLIC KEY-----\nMadeUp01MadeUp02MadeUp03\n-----END PUBLIC KEY-----",
        "The secret: nobody knows. The key: patience, always.",
    ],
)
def test_ignores_non_secret_assignments(text):
    assert find_secrets(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a = a + a\n",
        'a="',
        "a='''",
        "a",
        "a ",
        "=",
        "a: ",
        "--a",
        "<a",
        'k="{a" + ',
        "a=(\n",
    ]
    + ['get("a", ', "a: |\n ", "ENV ", "name=a value="],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets('a = "Zq8#"\n' + unit * 30_000 + "= \npwd = a")
    assert time.process_time() - start_time < 10


def test_overlapping_spans_are_merged_for_redaction(spark):
    texts = ["😀 token=0123456789abcdef0123 then pwd='Zq8#mmPx'.", "clean", None]
    scanned_df = scan_secrets(make_documents_df(spark, texts), mask="█")
    assert collect_sorted(scanned_df, "doc_id", "spans.kind", "redacted") == [
        (0, ["assign", "hex", "literal"], "😀 █ then pwd='█'."),
        (1, [], "clean"),
        (2, [], None),
    ]


def test_numbers_and_commit_ids_are_reported_but_not_redacted(spark):
    texts = [
        "pi is 3.14159265358979323846",
        f"see commit {'9f3c' * 10}",
        f"use {'9f3c' * 10}",
    ]
    assert collect_sorted(
        scan_secrets(make_documents_df(spark, texts)),
        "doc_id",
        "spans.kind",
        "redacted",
    ) == [
        (0, ["hex"], texts[0]),
        (1, ["hex"], texts[1]),
        (2, ["hex"], "use [REDACTED]"),
    ]


def test_secret_findings_counts_and_hashes_base_spans(spark, small_shop):
    expected = []
    for row in pq.read_table(f"{small_shop}/documents.parquet").to_pylist():
        spans = sorted(find_reference_spans(row["text"]), key=lambda span: span[1])
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans))
    assert collect_sorted(queries.secret_findings(spark, small_shop)) == sorted(
        expected
    )
