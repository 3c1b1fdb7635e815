"""Licence detection tests. The copyright holders in these texts are fictional."""

import hashlib
import textwrap
from pathlib import Path

import pytest

from loadbay.llm.licence_texts import TEXTS
from loadbay.llm.licences import common_licences, read_licences, scan_licences
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCS, documents
from tests.support import assert_same_rows

SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def test_matches_licence_variants_but_not_modified_terms(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    respelled = (
        mit.replace("sublicense", "Sub-Licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    commented = textwrap.indent(
        textwrap.fill(respelled, 9, break_long_words=False), " * "
    )
    bulleted = bsd.replace("1.", "*").replace("2.", "(b)").replace("HOLDER", "OWNER")
    copyright_header = "Copyright 2031, Nobody\nAll rights reserved.\n"
    notices = "released under the MIT licence\nLicensed under CC BY 4.0!"
    cases = [
        (
            "MIT License\r\n\r\nCopyright (c) 2031 A. Nobody\r\n" + mit.upper(),
            "MIT",
            ["MIT"],
        ),
        (f"/* © Made-up Ltd.\n{commented}\n */", "MIT", ["MIT"]),
        (copyright_header + bulleted, "BSD-3-Clause", ["BSD-3-Clause"]),
        (mit.replace("free of charge", "for a fee"), None, []),
        (mit + "Not for commercial use.", None, []),
        (f"{LONG_TEXT}\n{notices}", None, ["CC-BY-4.0", "MIT"]),
        ("It was never released under the MIT License.", None, []),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)])
    assert_same_rows(
        scan_licences(docs, common_licences(spark)).drop("digest"),
        [
            (doc_id, text_licence, licences, bool(licences))
            for doc_id, (_, text_licence, licences) in enumerate(cases)
        ],
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="the system keeps no licence texts"
)
def test_matches_long_licences_by_digest(spark):
    apache, gpl = (
        (SYSTEM_LICENCES / name).read_text() for name in ("Apache-2.0", "GPL-3")
    )
    cases = [
        (
            apache.replace("[yyyy] [name of copyright owner]", "2031 A. Nobody"),
            "Apache-2.0",
        ),
        (apache.partition("APPENDIX:")[0].upper(), "Apache-2.0"),
        (textwrap.indent(gpl.replace("https:", "http:"), "# "), "GPL-3.0"),
        (gpl.replace("You may convey", "You may not convey"), None),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    result_df = scan_licences(docs, common_licences(spark)).select(
        "doc_id", "text_licence"
    )
    assert_same_rows(
        result_df, [(doc_id, licence) for doc_id, (_, licence) in enumerate(cases)]
    )


def test_scans_edge_case_documents_against_licence_directory(spark, tmp_path):
    for name, text in {
        "B-1.0": "One, two!",
        "A-1.0": "one\ntwo",
        "Blank": "--",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    licences_df = read_licences(spark, str(tmp_path))
    actual = {
        row.doc_id: row
        for row in scan_licences(
            documents(spark, EDGE_CASE_DOCS), licences_df
        ).collect()
    }
    assert actual.keys() == dict(EDGE_CASE_DOCS).keys()
    assert {key: row.licences for key, row in actual.items() if row.has_licence} == {
        5: ["A-1.0"]
    }
    assert actual[5].digest == hashlib.sha256(b"onetwo").hexdigest()
    assert scan_licences(documents(spark, []), licences_df.limit(0)).isEmpty()
