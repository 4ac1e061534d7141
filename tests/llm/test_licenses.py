import pytest

from screenforge.llm.licenses.catalog import NOTICES, Terms
from screenforge.llm.licenses.expressions import evaluate, to_postfix
from screenforge.llm.licenses.scan import LicenseScanner, scan_licenses
from screenforge.llm.queries import license_scan
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    split_words,
)

LICENSE_CASES = [
    (
        "// SPDX-License-Identifier: MIT OR GPL-3.0-or-later",
        "mit OR gpl-3.0-or-later",
        "permissive",
    ),
    (
        "/* SPDX-License-Identifier: (MIT OR ISC) AND GPL-2.0+ */",
        "(mit OR isc) AND gpl-2.0+",
        "copyleft",
    ),
    (
        "spdx-license-identifier: CC-BY-NC-4.0 or MIT. More prose",
        "cc-by-nc-4.0 OR mit",
        "permissive",
    ),
    (
        "é SPDX-License-Identifier: BSD-3-Clause\nand so on",
        "bsd-3-clause",
        "permissive",
    ),
    (
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0",
        "gpl-2.0-only WITH classpath-exception-2.0",
        "weak_copyleft",
    ),
    ("SPDX-License-Identifier: LicenseRef-House", "licenseref-house", "unknown"),
    ("SPDX-License-Identifier: (MIT OR", "unknown", "unknown"),
    ("SPDX-License-Identifier:", "unknown", "unknown"),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc", "restricted"),
    ("the GNU Lesser General\nPublic  License", "lgpl", "weak_copyleft"),
    (
        "the GNU General Public License, version 3, or the MIT License",
        "gpl OR mit",
        "permissive",
    ),
    (
        "MIT License or Apache License. All Rights Reserved.",
        "(mit OR apache) AND reserved",
        "reserved",
    ),
    ("mit der Zeit, acc by, cc bye", None, None),
]


@pytest.mark.parametrize(("text", "expression", "terms"), LICENSE_CASES)
def test_scanner_resolves_spdx_tags_and_notices_to_license_terms(
    text, expression, terms
):
    assert LicenseScanner(NOTICES).scan(text.encode())[3:5] == (expression, terms)


def test_expressions_follow_spdx_operator_precedence():
    assert (
        to_postfix("a or b and c with d or e".split())
        == "a b c d with and or e or".split()
    )
    assert evaluate("mit or gpl and reserved".split()).terms == Terms.PERMISSIVE
    assert evaluate("( mit or gpl ) and reserved".split()).terms == Terms.RESERVED
    assert evaluate(["("] * 50_000 + ["mit"] + [")"] * 50_000).text == "mit"


@pytest.mark.parametrize(
    "tokens",
    ["", "or", "a or", "a b", "( a", "a )", "( )", "( a or b ) with c", "a ( b )"],
)
def test_rejects_malformed_expressions(tokens):
    with pytest.raises(ValueError):
        evaluate(tokens.split())


def test_license_scan_finds_all_occurrences_of_base_phrases(spark, tmp_path):
    docs = [
        *enumerate(text for text, _, _ in LICENSE_CASES),
        (50, "cc cc BY cc_by CC—by all rights reserved all rights reserved"),
        (51, LONG_TEXT + " General Public License"),
        *EDGE_CASE_DOCS,
    ]
    make_documents_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    phrase_labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc_id, text in docs:
        words = split_words(text)
        ngrams = [
            (i, " ".join(words[i : i + n]))
            for n in (2, 3)
            for i in range(len(words) - n + 1)
        ]
        positions = [i for i, ngram in ngrams if ngram in phrase_labels]
        labels = ",".join(
            sorted(
                {phrase_labels[ngram] for _, ngram in ngrams if ngram in phrase_labels}
            )
        )
        first_pos = min(positions, default=None)
        last_pos = max(positions, default=None)
        expected.append(
            (doc_id, len(words), len(positions), first_pos, last_pos, labels)
        )

    rows = license_scan(spark, tmp_path).collect()
    assert sort_rows(row[:6] for row in rows) == sort_rows(expected)
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0
    assert {row.labels for row in rows if row.doc_id in (4, 8)} == {
        "gpl,spdx",
        "cc-by,cc-by-nc",
    }


def test_scan_licenses_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
