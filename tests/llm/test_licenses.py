"""Tests that license matching ignores formatting but not wording. Copyright holders are fictional."""

import random
import re
import textwrap
from itertools import combinations

import pytest

from tests.comparison import assert_same_rows, data_dir
from tests.llm.samples import make_docs_df, make_text, with_conflicting_columns
from upliftspark.llm import license_texts, licenses, queries
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources.tables import read_table

NOTICES = {
    "all rights reserved.": "LicenseRef-All-Rights-Reserved",
    "licensed under cc by-nc 4.0.": "CC-BY-NC-4.0",
    "licensed under the apache license, version 2.0.": "Apache-2.0",
    "released under the mit license.": "MIT",
    "this work is licensed under the gnu general public license, version 3.": "GPL-3.0",
}


def as_comment(text: str) -> str:
    return textwrap.fill(
        " ".join(text.split()), 50, initial_indent=" * ", subsequent_indent=" * "
    )


@pytest.mark.parametrize("broadcast_limit", [licenses.MAX_BROADCAST_DIGESTS, 0])
def test_handles_variants_near_misses_and_edge_cases(
    spark, monkeypatch, as_on_a_cluster, broadcast_limit
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", broadcast_limit)
    mit, (bsd, _) = license_texts.MIT, license_texts.LICENSE_TEXTS["BSD-3-Clause"]
    mit_variant = as_comment(
        mit.replace("sublicense", "sub-licence").replace('"', "”").upper()
    )
    bsd_variant = (
        bsd.replace("1. ", "(a) ").replace("2. ", "* ").replace("HOLDER OR", "OWNER OR")
    )
    gpl_header = as_comment(license_texts.GPL_HEADER.format(version=3))
    cases = [
        (
            f"MIT Licence\r\n\r\nCopyright (c) 2021 A. Nobody\r\n{mit_variant}",
            [(1, "text", "MIT")],
        ),
        (
            f"© 1999 Nobody\nAll rights reserved.\n\n{bsd_variant}",
            [(1, "text", "BSD-3-Clause")],
        ),
        (f"int x;\n\n{gpl_header}\n\nint y;", [(3, "paragraph", "GPL-3.0-or-later")]),
        (
            f"{make_text(100_000, 1)}\n# SPDX-License-Identifier: ISC",
            [(2, "line", "ISC")],
        ),
        (mit.replace("free of charge", "for a fee"), []),
        ("This work is not licensed under the MIT License.", []),
        ("Licensed under the Apache License, Version 20.", []),
        ("Copyright 2020 Nobody", []),
        ("", []),
        (None, []),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*rows, rows[0], (None, mit)])
    )
    result_df = licenses.scan_licenses(docs_df, licenses.build_license_catalogue(spark))
    expected = [
        *enumerate(matches for _, matches in cases),
        (None, [(1, "text", "MIT")]),
    ]
    assert_same_rows(result_df.select("doc_id", "matches"), expected)


def test_detects_common_headers_and_full_text_of_long_licenses(spark):
    mit, (bsd, _) = license_texts.MIT, license_texts.LICENSE_TEXTS["BSD-3-Clause"]
    rights_reserved_id = "LicenseRef-All-Rights-Reserved"
    long_licenses = license_texts.load_long_license_texts()
    cases = [
        (f"{mit}\nint x;", ["MIT"]),
        (
            f"Copyright (c) 2020, Nobody\nAll rights reserved.\n\n{bsd}\n\nint x;",
            ["BSD-3-Clause"],
        ),
        (
            as_comment(f"Copyright 2020 Nobody Inc. All rights reserved. {bsd}"),
            ["BSD-3-Clause"],
        ),
        ("Copyright 2020 A. Licensed under the MIT License.", ["MIT"]),
        ("(c) 2020 Nobody, released under the MIT licence. See the file.", ["MIT"]),
        ("Copyright 2020 A. Nobody. All Rights Reserved.", [rights_reserved_id]),
        (
            f"All rights reserved.\n{make_text(200, 1)}\n{mit}",
            [rights_reserved_id, "MIT"],
        ),
        ("Not all rights reserved.", []),
        ("// SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0-only"]),
        (long_licenses["MPL-2.0"].replace("royalty-free", "paid"), []),
        (
            long_licenses["GPL-2.0"].replace(
                "Copyright (C) 1989", "At a new address\n(C) 1989"
            ),
            ["GPL-2.0"],
        ),
    ]
    for license_id, text in long_licenses.items():
        cases += [
            (text, [license_id]),
            (f"/*\n{textwrap.indent(text, ' * ')} */\nint x;", [license_id]),
        ]
    docs_df = make_docs_df(spark, enumerate(text for text, _ in cases))
    result_df = licenses.scan_licenses(docs_df, licenses.build_license_catalogue(spark))
    assert_same_rows(
        result_df.select("doc_id", "licenses"),
        enumerate(license_ids for _, license_ids in cases),
    )


def test_line_span_matching_agrees_with_brute_force(spark):
    def normalize(text: str) -> str:
        text = text.lower().replace("licence", "license").replace("&", "and")
        return " ".join(re.findall("[a-z]+", re.sub("(?m)copyright 20.*$", "", text)))

    def make_line() -> str:
        return " ".join(
            rng.choices(["use", "Licence", "LICENSE,", "&", "and", "#"], k=3)
        )

    rng, expected = random.Random(2), []
    known_licenses = [
        make_line(),
        *(f"{make_line()}\n{make_line()}" for _ in range(30)),
    ]
    known_licenses = [(normalize(text), text) for text in known_licenses]
    texts = [
        [
            rng.choice(
                [make_line(), make_line(), make_line(), "", "Copyright 2020 Nobody"]
            )
            for _ in range(12)
        ]
        for _ in range(300)
    ]
    for doc_id, lines in enumerate(texts):
        lines = [line for line in lines if normalize(line)]
        spans = combinations(range(len(lines) + 1), 2)
        candidates = [
            (set(range(start, end)), normalize("\n".join(lines[start:end])))
            for start, end in spans
        ]
        matches = [
            (span, license_id)
            for span, license_id in candidates
            if license_id in dict(known_licenses)
        ]
        license_ids = {
            license_id
            for span, license_id in matches
            if not any(span < other for other, _ in matches)
        }
        expected.append((doc_id, sorted(license_ids)))
    assert 50 < sum(bool(license_ids) for _, license_ids in expected) < 290

    docs_df = make_docs_df(spark, enumerate(map("\n".join, texts)))
    catalogue_df = create_small_dataframe(
        spark, known_licenses, "license_id string, text string"
    )
    assert_same_rows(
        licenses.scan_licenses(docs_df, catalogue_df).select("doc_id", "licenses"),
        expected,
    )


def test_custom_catalogue_handles_edge_cases_and_empty_inputs(spark):
    known_licenses = [
        ("B", "Do as you like"),
        ("A", "do as you LIKE!"),
        ("A", "Do as you like"),
    ]
    known_licenses += [("C", None), (None, "x"), ("D", "")]
    catalogue_df = create_small_dataframe(
        spark, known_licenses, "license_id string, text string"
    )
    docs_df = make_docs_df(spark, [(1, "Do as\nyou like."), (2, "x"), (3, "")])
    assert_same_rows(
        licenses.scan_licenses(docs_df, catalogue_df).drop("matches"),
        [(1, True, ["A", "B"]), (2, False, []), (3, False, [])],
    )
    assert (
        licenses.scan_licenses(docs_df, catalogue_df.limit(0))
        .filter("NOT has_license")
        .count()
        == 3
    )
    assert licenses.scan_licenses(docs_df.limit(0), catalogue_df).count() == 0


def test_frequent_line_matching_only_a_license_prefix_is_not_joined(spark, monkeypatch):
    original_map_texts = licenses.map_texts
    columns_by_type = {}

    def record_column(func, text, return_type):
        return columns_by_type.setdefault(
            return_type, original_map_texts(func, text, return_type)
        )

    monkeypatch.setattr(licenses, "map_texts", record_column)
    known_licenses = [
        (f"L{count}", "Use " + "freely " * count) for count in range(1, 40)
    ]
    catalogue_df = create_small_dataframe(
        spark, known_licenses, "license_id string, text string"
    )
    docs_df = make_docs_df(spark, [(1, "Use caution\n" * 100 + "Use freely")])
    assert licenses.scan_licenses(docs_df, catalogue_df).first().matches == [
        (101, "line", "L1")
    ]
    (units,) = docs_df.select(columns_by_type[licenses.UNITS]).first()
    assert [(unit.scope, unit.line) for unit in units] == [("text", 1), ("line", 101)]


def test_detects_notices_in_sample_documents(spark):
    input_dir, expected = data_dir("sf0.01"), []
    for doc in read_table(spark, input_dir, "documents").collect():
        license_ids = {
            NOTICES[line] for line in doc.text.lower().split("\n") if line in NOTICES
        }
        expected.append((doc.doc_id, bool(license_ids), ",".join(sorted(license_ids))))
    assert any(has_license for _, has_license, _ in expected)
    assert_same_rows(
        queries.document_licenses(spark, input_dir).drop("matches"), expected
    )
