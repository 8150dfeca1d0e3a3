"""License detection tests, using synthetic notices whose wording is not in the training data."""

from __future__ import annotations

import textwrap
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from seasonvar.llm.license_notices import LICENSE_FAMILIES
from seasonvar.llm.licenses import CLASSES, fit_license_model, scan_licenses
from seasonvar.llm.queries import document_licenses, table
from seasonvar.llm.spdx import TAG, leading_expression
from tests.llm.corpora import collect_by_id, documents, sort_rows, random_text

CREATIVE_COMMONS_PREFIX = "This work is licensed under a Creative Commons Attribution"
LICENSE_NOTICES = {
    "You may use this file under the Apache License 2.0 only.": "Apache",
    "The code comes under the MIT license.": "MIT",
    "RELEASED UNDER THE MIT LICENSE!!": "MIT",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Available under the GNU General Public License v3.": "GPL",
    "Covered by the GNU Lesser General Public License 2.1.": "LGPL",
    "Offered under the GNU Affero General Public License.": "AGPL",
    "Photo by Ann Other, CC BY 2.0.": "CC-BY",
    "Text is available under CC BY-SA 3.0.": "CC-BY-SA",
    "Shared as CC BY-NC-SA 4.0.": "CC-BY-NC",
    "Copyright 2020 Example Ltd. All Rights Reserved.": "rights-reserved",
    "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy of this\n"
    "# software and associated documentation files.": "MIT",
    f"{CREATIVE_COMMONS_PREFIX}-NoDerivs 3.0 Unported License.": "CC-BY-ND",
    f"{CREATIVE_COMMONS_PREFIX}-Non-Commercial 4.0 International License.": "CC-BY-NC",
    f"{CREATIVE_COMMONS_PREFIX}-Share Alike 3.0 License.": "CC-BY-SA",
    f"{CREATIVE_COMMONS_PREFIX} 4.0 International License.": "CC-BY",
    f"{random_text(30, 3)} {CREATIVE_COMMONS_PREFIX}\nNonCommercial 2.5 License.": "CC-BY-NC",
    "Licensed under GPLv3.": "GPL",
    "License: MIT": "MIT",
    "License: Apache-2.0": "Apache",
    "Released under the GNU General Public Licence.": "GPL",
    "Licensed under the Frobnitz Community License, Version 2.0.": "unknown",
    "Distributed under the terms of the Zebra Public License.": "unknown",
}
NON_LICENSE_TEXTS = [
    "He lost his fishing license.",
    "She teaches at MIT.",
    "All seats are reserved.",
    "The work of the general was made public.",
    "It is under the table.",
]


@pytest.fixture(scope="module")
def model(spark):
    corpus = [
        (n, f"{random_text(30, n)} of the and to in a is for.\n{random_text(9, -n)}.")
        for n in range(200)
    ]
    return fit_license_model(documents(spark, corpus))


def test_classifies_unseen_notices_by_family(model):
    texts = [
        f"{random_text(40, 1)}.\n\n{text}\n{random_text(40, 2)}."
        for text in [*LICENSE_NOTICES, *NON_LICENSE_TEXTS]
    ]
    actual = [
        [notice[0] for notice in notices]
        for notices in model.notices(pa.array(texts), 0.7)
    ]
    expected = [[family] for family in LICENSE_NOTICES.values()] + [[]] * len(
        NON_LICENSE_TEXTS
    )
    assert dict(zip([*LICENSE_NOTICES, *NON_LICENSE_TEXTS], actual)) == dict(
        zip([*LICENSE_NOTICES, *NON_LICENSE_TEXTS], expected)
    )


def test_detects_all_licenses_in_paragraph_but_not_related_families(model):
    tag = "SPDX-License-Identifier:"
    expected = {
        f"{tag} MIT\n{tag} GPL-3.0": ["GPL", "MIT"],
        f"{tag} MIT OR Apache-2.0": ["Apache", "MIT"],
        f"{tag} Apache-2.0 OR MIT OR Zlib": ["Apache", "MIT", "unknown"],
        "Released under the MIT License. See the LICENSE file for details.": ["MIT"],
        "All rights reserved. Use of this source code is governed by a BSD-style license.": [
            "BSD",
            "rights-reserved",
        ],
        "Released under the MIT License or the GNU General Public License.": [
            "GPL",
            "MIT",
        ],
        "Text is licensed under CC BY-SA 4.0 and photos under CC BY 2.0.": [
            "CC-BY",
            "CC-BY-SA",
        ],
        "Licensed under the Zebra Public License. All rights reserved.": [
            "rights-reserved",
            "unknown",
        ],
        f"{tag} CC-BY-NC-SA-4.0": ["CC-BY-NC"],
    }
    for name, family in LICENSE_FAMILIES.items():
        notice_texts = [f"Licensed under the {alias}." for alias in family.names]
        expected |= {
            text: [name] for text in [*notice_texts, *family.tags, *family.sentences]
        }
    actual = model.notices(pa.array(list(expected)), 0.7)
    assert (
        dict(
            zip(
                expected,
                [sorted(notice[0] for notice in notices) for notices in actual],
            )
        )
        == expected
    )


def detect_license_families(model, texts) -> list[list[str]]:
    return [
        sorted({notice[0] for notice in notices})
        for notices in model.notices(pa.array(texts), 0.7)
    ]


def test_accuracy_on_unseen_sentence_templates(model):
    templates = [
        "Feel free to reuse these slides under the {}.",
        "Our dataset is provided under {} terms.",
        "Contributions fall under the {}, like the rest of the tree.",
        "Licence - {}",
        "(c) 2019 Ann Other, {}",
        "You can copy it as the {} allows.",
    ]
    cases = [
        (name, alias)
        for name, family in LICENSE_FAMILIES.items()
        for alias in family.names
    ]
    predictions = detect_license_families(
        model, [template.format(alias) for template in templates for _, alias in cases]
    )
    labels = [[name] for name, _ in cases] * len(templates)
    assert (
        np.mean([actual == expected for actual, expected in zip(predictions, labels)])
        >= 0.95
    )
    assert all(
        set(actual) <= {*expected, "unknown"}
        for actual, expected in zip(predictions, labels)
    )


@pytest.mark.parametrize("width", [None, 50, 10**6])
def test_classifies_full_license_text_regardless_of_line_wrapping(model, width):
    for name in "Apache", "MIT", "MPL", "public-domain":
        (text,) = LICENSE_FAMILIES[name].texts
        if width:
            text = "\n\n".join(
                textwrap.fill(paragraph, width) for paragraph in text.split("\n\n")
            )
        assert detect_license_families(model, [text]) == [[name]]


def test_templates_cannot_override_classifier_prediction(model):
    class_order = [
        {"MIT": "Apache", "Apache": "MIT"}.get(name, name) for name in CLASSES
    ]
    class_order = list(map(CLASSES.index, class_order))
    regression = model.regression
    swapped = regression._replace(
        weights=regression.weights[:, class_order], bias=regression.bias[class_order]
    )
    texts = ["Released under the MIT License.", "Released under the Apache License."]
    assert detect_license_families(model, texts) == [["MIT"], ["Apache"]]
    assert detect_license_families(replace(model, regression=swapped), texts) == [
        [],
        [],
    ]


def test_detects_complete_notice_at_any_offset_in_long_paragraph(model):
    notice = f"{CREATIVE_COMMONS_PREFIX}-NoDerivatives 4.0 International License."
    texts = [
        f"{random_text(offset, 1)}. {notice} {random_text(100, 2)}"
        for offset in range(40, 110)
    ]
    assert detect_license_families(model, texts) == [["CC-BY-ND"]] * len(texts)


@pytest.mark.parametrize(
    "text, spelling, licenses, rest",
    [
        (" MIT */", "MIT", "MIT", " */"),
        ("((A or B) OR C and A). Next", "A OR B OR C AND A", "A B C", ". Next"),
        (
            "(A-1.0+ OR B) AND C WITH D-2 see",
            "(A-1.0+ OR B) AND C WITH D-2",
            "A-1.0+ B C",
            " see",
        ),
        ("DocumentRef-a:LicenseRef-b-->", *["DocumentRef-a:LicenseRef-b"] * 2, "-->"),
    ],
)
def test_parses_leading_spdx_expression_and_returns_remainder(
    text, spelling, licenses, rest
):
    expression, remainder = leading_expression(text)
    assert (expression.spelling, " ".join(expression.licenses), remainder) == (
        spelling,
        licenses,
        rest,
    )


@pytest.mark.parametrize(
    "text", ["", "A OR", "(A", "A WITH (B)", "AND", "(" * 9999], ids=range(6)
)
def test_malformed_spdx_expressions_are_left_unparsed(text):
    assert leading_expression(text) == (None, text)


def test_reports_spdx_expression_and_excludes_exception_from_licenses(spark, model):
    text = f"int x;\n/* {TAG} (MIT or GPL-2.0-only WITH Linux-syscall-note) AND (ISC) */\nint y;"
    row = scan_licenses(documents(spark, [(1, text)]), model).first()
    assert row.spdx == ["(MIT OR GPL-2.0-only WITH Linux-syscall-note) AND ISC"]
    assert row.licenses == ["GPL", "ISC", "MIT"] and {
        notice.last_line for notice in row.notices
    } == {1}


def test_prediction_without_matching_template_is_unknown(model):
    texts = pa.array(["Licensed under the Mozilla Public terms."])
    assert [model.notices(texts, threshold)[0][0][0] for threshold in (0.5, 0.7)] == [
        "MPL",
        "unknown",
    ]


def test_locates_notices_anywhere_in_long_text(spark, model):
    lines = [f"{random_text(20, n)}." for n in range(3000)]
    lines[5:5] = ["Licensed under the", "Apache License, Version 2.0."]
    lines.append(
        f"{random_text(300, 1)} Released under the MIT License. {random_text(300, 2)}"
    )
    (row,) = scan_licenses(documents(spark, [(1, "\n".join(lines))]), model).collect()
    assert row.licenses == ["Apache", "MIT"]
    assert [tuple(notice)[:3] for notice in row.notices] == [
        ("Apache", 5, 6),
        ("MIT", 3002, 3002),
    ]
    assert all(
        notice.probability > 0.5 and notice.similarity == 1 for notice in row.notices
    )


def test_handles_null_empty_and_duplicate_rows(spark):
    model = fit_license_model(documents(spark, []))
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n?"),
        (None, "MIT License"),
        *[(4, "MIT License")] * 2,
    ]
    licenses_df = scan_licenses(documents(spark, rows), model).select(
        "doc_id", "licenses"
    )
    expected = [(1, []), (2, []), (3, []), (None, ["MIT"]), (4, ["MIT"]), (4, ["MIT"])]
    assert sort_rows(licenses_df) == sort_rows(expected)
    assert scan_licenses(documents(spark, []), model).collect() == []


def test_sample_corpus_licenses_match_substring_search(spark, sample_folder):
    phrases = {
        "Apache": "apache license",
        "CC-BY-NC": "cc by-nc",
        "GPL": "general public license",
    }
    phrases |= {"MIT": "mit license", "rights-reserved": "all rights reserved"}
    results_by_id = collect_by_id(document_licenses(spark, sample_folder))
    for row in table(spark, sample_folder, "documents").collect():
        expected = [
            family for family, phrase in phrases.items() if phrase in row.text.lower()
        ]
        assert results_by_id[row.doc_id].licenses == expected
