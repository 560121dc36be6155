"""Tests for licence detection. All copyright holders and notices are synthetic."""

import textwrap

import pyarrow as pa
import pytest

from gridloom.llm.licences import read_catalogue, scan_licences
from gridloom.llm.licences.canonical import canonicalise_texts
from gridloom.llm.licences.catalogue import ALL_RIGHTS_RESERVED, FULL_TEXTS, HEADERS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_id,
    make_docs_df,
    random_text,
    make_jvm_df,
    with_conflicting_columns,
)

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
MIT_WITH_TITLE = f"The MIT Licence (MIT)\n\nCopyright © 2019 A. Nobody\n{textwrap.fill(MIT.upper(), 50)}"
MIT_IN_COMMENT = textwrap.indent(
    MIT.replace("sublicense", "sub-licence"), " * "
).replace("\n", "\r\n")
BSD_RIGHTS_RESERVED = (
    "Copyright (c) 2001, Example Ltd\nAll rights reserved.\n"
    + BSD.replace("HOLDER", "OWNER")
)
SOURCE_FILE = textwrap.indent(HEADERS["GPL-3.0-or-later"], "# ") + "\n#\nimport os"
TWO_NOTICES = "Released under the MIT License.\nLicensed under CC BY-NC 4.0."
NO_LICENCE = [], None, None
CASES = [
    (MIT_WITH_TITLE, ["MIT"], "permissive", "text"),
    (MIT_IN_COMMENT, ["MIT"], "permissive", "text"),
    (
        BSD_RIGHTS_RESERVED.replace("\n2.", "\n b)"),
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        "permissive",
        "text",
    ),
    (
        FULL_TEXTS["BSD-2-Clause"].replace('"AS IS"', "“AS IS”"),
        ["BSD-2-Clause"],
        "permissive",
        "text",
    ),
    (SOURCE_FILE, ["GPL-3.0-or-later"], "share_alike", "paragraph"),
    (
        f"{random_text(1, 40)}\nLICENCED UNDER THE APACHE LICENSE v2\n{random_text(2, 9)}",
        ["Apache-2.0"],
        "permissive",
        "line",
    ),
    (
        f"{EDGE_CASE_TEXTS[-1]}\n// SPDX-License-Identifier: MPL-2.0",
        ["MPL-2.0"],
        "share_alike",
        "line",
    ),
    (TWO_NOTICES, ["CC-BY-NC-4.0", "MIT"], "non_commercial", "line"),
    (
        f"{random_text(3, 5)}\n(c) 2020 Example Ltd. All Rights Reserved.",
        [ALL_RIGHTS_RESERVED],
        "reserved",
        "line",
    ),
    (MIT.replace("free of charge", "for a fee"), *NO_LICENCE),
    (MIT + "The Software shall be used for good.", *NO_LICENCE),
    ("It was never released under the MIT License.", *NO_LICENCE),
    *((text, *NO_LICENCE) for text in EDGE_CASE_TEXTS),
]


def test_detects_known_licences_and_ignores_modified_terms(spark):
    rows_by_id = collect_by_id(
        scan_licences(
            with_conflicting_columns(make_docs_df(spark, [text for text, *_ in CASES]))
        )
    )
    assert [tuple(rows_by_id[doc_id][1:4]) for doc_id in range(len(CASES))] == [
        tuple(case[1:]) for case in CASES
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Copyright 2020 Someone\ncopyright notice\n(c) You must",
            "\ncopyrightnotice\nyoumust",
        ),
        (
            "Non-Commercial licence & Programme, Version 2.0",
            "noncommerciallicenseandprogram2",
        ),
        ("v. 2.1 — Ünïcode «quotes»", "21ünïcodequotes"),
        (None, ""),
    ],
)
def test_canonical_form(text, expected):
    assert canonicalise_texts(pa.array([text], pa.string())).to_pylist() == [expected]


def test_custom_catalogue_with_duplicate_doc_ids(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Do as you like,\nbut say thank you.\n")
    (tmp_path / "Zlib.txt").write_text("A stand-in for the real text.")
    (tmp_path / "Blank.txt").write_text("Copyright 2020 Someone\n")
    custom_text = "do as you like but say THANK YOU"
    rows = [
        (1, custom_text, None),
        (1, custom_text, None),
        (1, "A stand-in for the real text", None),
        (None, custom_text, None),
        (2, "", None),
    ]
    rows_by_id = collect_by_id(
        scan_licences(
            make_jvm_df(spark, rows, SCHEMA), read_catalogue(spark, str(tmp_path))
        )
    )
    expected = {
        1: (["Own-1.0", "Zlib"], "unclassified"),
        None: (["Own-1.0"], "unclassified"),
        2: ([], None),
    }
    assert {
        doc_id: (row.licences, row.terms) for doc_id, row in rows_by_id.items()
    } == expected


def test_empty_input(spark):
    assert scan_licences(make_docs_df(spark, [])).collect() == []
