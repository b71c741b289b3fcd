"""Tests for license scanning on reformatted licenses, notices and near misses.

All copyright holders are fictional.
"""

import random
import re
import textwrap
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.llm import queries
from shoptrail.llm.license_scan import EQUIVALENT_SPELLINGS, scan_licenses
from shoptrail.llm.license_texts import TEXTS, known_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_prose,
    with_clashing_columns,
)
from tests.shops import make_df, collect_sorted

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def test_detects_licenses_in_full_texts_paragraphs_and_lines(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    respelled = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    commented = textwrap.indent(textwrap.fill(TEXTS["Apache-2.0"], 60), " * ")
    bulleted = re.sub(r"(?m)^\d\.", "*", bsd).replace("HOLDER OR", "OWNER OR")
    with_holder = bsd.replace("the copyright holder", "Nocorp, Inc.").replace(
        "COPYRIGHT", "NOCORP"
    )
    heading = "The MIT License (MIT)\n\nCopyright (c) 2020 A. Nobody"
    cases = {
        **{text: ([license_id], True) for license_id, text in TEXTS.items()},
        f"{heading}\n\n{respelled.upper()}": (["MIT"], True),
        f"/* © 2019 Nocorp\n{commented}\n */".replace("\n", "\r\n"): (
            ["Apache-2.0"],
            True,
        ),
        f"(c) 2001 Nocorp. All rights reserved.\n{bulleted}": (
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED_ID],
            True,
        ),
        with_holder: (["BSD-3-Clause"], True),
        with_holder.replace("may be used", "must be used"): ([], False),
        f"{generate_prose(1, 30)}\n\n{mit}": (["MIT"], False),
        f"{generate_prose(1, 50_000)}\n// SPDX-License-Identifier: MPL-2.0": (
            ["MPL-2.0"],
            False,
        ),
        "Licenced under CC BY-NC 4.0.\nLicence: ISC": (["CC-BY-NC-4.0", "ISC"], False),
        mit.replace("free of charge", "for a fee"): ([], False),
        "This is not released under the MIT License.": ([], False),
        "Copyright 2020 A. Nobody": ([], False),
        **dict.fromkeys(EDGE_CASE_TEXTS, ([], False)),
    }
    actual = collect_sorted(scan_licenses(make_documents_df(spark, cases)))
    assert [row[1:] for row in actual] == list(cases.values())


def test_detects_spdx_expressions_and_notices_after_copyright_statement(spark):
    tag = "SPDX-License-Identifier:"
    copyright_line = "Copyright (c) 2020 Nocorp"
    mit = TEXTS["MIT"]
    header = textwrap.indent(
        f"{copyright_line}\n\n{TEXTS['BSD-3-Clause']}", "# ", lambda _: True
    )
    cases = {
        f"{tag} GPL-2.0+": ["GPL-2.0-or-later"],
        f"{tag} GPL-3.0+": ["GPL-3.0-or-later"],
        f"{tag} GPL-2.0": ["GPL-2.0-only"],
        f"{tag} GPL-2.0-or-later": ["GPL-2.0-or-later"],
        f"{tag} AGPL-3.0": ["AGPL-3.0-only"],
        f"{tag} LGPL-2.1-only": ["LGPL-2.1-only"],
        f"{tag} MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        f"x\n/* {tag} ((GPL-2.0+ WITH Some-note) OR Zlib) */\ny": [
            "GPL-2.0-or-later",
            "Zlib",
        ],
        f"Harvard or MIT\n{tag} ISC": ["ISC"],
        "Copyright 2020 Acme. Licensed under the MIT License.": ["MIT"],
        f"{copyright_line}, Inc. Licensed under the MIT License.": ["MIT"],
        f"{copyright_line}. All rights reserved. Released under the ISC License.": [
            "ISC",
            ALL_RIGHTS_RESERVED_ID,
        ],
        f"{copyright_line}, Inc. Not licensed under the MIT License.": [],
        f"{copyright_line}. {' '.join(mit.split())}": ["MIT"],
        f"{copyright_line} {' '.join(mit.split())}": ["MIT"],
        f"{copyright_line}\n\n{mit}".replace("\n", "\r"): ["MIT"],
        f"{header}\nimport os\n": ["BSD-3-Clause"],
        f"{TEXTS['BSD-2-Clause']}\nint main() {{}}": ["BSD-2-Clause"],
    }
    actual = collect_sorted(scan_licenses(make_documents_df(spark, cases)))
    assert dict(zip(cases, [row[1] for row in actual])) == cases


def test_reformatted_and_corrupted_texts_match_python_reference(spark):
    def normalize_text(text: str) -> str:
        normalized = "".join(
            filter(str.isalnum, re.sub(r"(?m)^\W*\d\. ", "", text).lower())
        )
        for variant, canonical in EQUIVALENT_SPELLINGS.items():
            normalized = normalized.replace(variant, canonical)
        return normalized

    rng = random.Random(1)
    license_by_text = {
        normalize_text(text): license_id for license_id, text in known_texts()
    }
    notices = [text for _, text in known_texts() if "\n" not in text]
    mutations = [str.upper, " * {}!".format, "{} too".format, lambda text: text[:-1]]
    mutations += [
        lambda text: text.replace("icense", "icence"),
        lambda text: text.replace(" ", "\n"),
    ]
    texts = [rng.choice(mutations)(rng.choice(notices).strip()) for _ in range(300)]
    texts += [
        f"{generate_prose(i, 9)}\n{notice}\n\n{texts[i]}"
        for i, notice in enumerate(texts[200:])
    ]

    def find_licenses(text: str) -> list[str]:
        segments = map(normalize_text, [text, *text.split("\n\n"), *text.split("\n")])
        return sorted(
            {
                license_by_text[segment]
                for segment in segments
                if segment in license_by_text
            }
        )

    expected = list(enumerate(map(find_licenses, texts)))
    assert (
        collect_sorted(
            scan_licenses(make_documents_df(spark, texts)), "doc_id", "licenses"
        )
        == expected
    )
    assert 200 < sum(bool(licenses) for _, licenses in expected) < 380


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="the system keeps no licence texts"
)
def test_matches_long_licenses_by_digest(spark):
    files = {"Apache-2.0": "Apache-2.0", "CC0-1.0": "CC0-1.0", "MPL-2.0": "MPL-2.0"}
    files |= {
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-3": "LGPL-3.0-only",
    }
    cases = {
        (SYSTEM_LICENSES_DIR / file).read_text(): license_id
        for file, license_id in files.items()
    }
    apache = (SYSTEM_LICENSES_DIR / "Apache-2.0").read_text()
    terms = apache.partition("END OF TERMS")[0]
    filled = apache.replace("[yyyy] [name of copyright owner]", "2020 A. Nobody")
    braced = apache.replace("[", "{").replace("]", "}").replace("http:", "https:")
    cases |= dict.fromkeys([terms, filled, braced], "Apache-2.0")
    modified_terms = terms.replace("royalty-free", "royalty-bearing")
    *matched_rows, modified_row = collect_sorted(
        scan_licenses(make_documents_df(spark, [*cases, modified_terms]))
    )
    for license_id, (_, licenses, is_license_text) in zip(
        cases.values(), matched_rows, strict=True
    ):
        assert license_id in licenses and is_license_text
    assert modified_row[1:] == ([], False)


def test_groups_rows_by_key_and_accepts_custom_catalog(spark):
    entries = [("Own", "Use it kindly."), ("Own", "use it KINDLY"), ("Other", "Ask.")]
    catalog_df = make_df(
        spark, "license string, text string", [*entries, ("Null", None)]
    )
    rows = [
        (1, "Use it, kindly"),
        (1, "Use it, kindly"),
        (1, "ask"),
        (None, "x\nask"),
        (2, ""),
    ]
    df = make_df(spark, "doc_id long, text string", rows)
    df = with_clashing_columns(df, ["license", "digest"])
    assert collect_sorted(scan_licenses(df, catalog_df)) == [
        (None, ["Other"], False),
        (1, ["Other", "Own"], True),
        (2, [], False),
    ]
    assert scan_licenses(df.limit(0), catalog_df).collect() == []


def test_query_finds_notices_without_python_udfs(spark, small_shop):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED_ID,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            row["doc_id"],
            ",".join(
                license_id
                for line, license_id in notices.items()
                if line in row["text"]
            ),
        )
        for row in pq.read_table(f"{small_shop}/documents.parquet").to_pylist()
    ]
    findings_df = queries.license_findings(spark, small_shop)
    assert not re.search("Python|Arrow|Pandas|RDD", get_executed_plan(findings_df))
    assert collect_sorted(findings_df, "doc_id", "licenses") == sorted(expected)
