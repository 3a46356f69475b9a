import random
import re

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql_definition, generated_source
from tillhouse.llm.license_terms import (
    LICENSE_CATEGORIES,
    evaluate_expression,
    family_of,
    to_postfix,
)
from tillhouse.llm.licenses import NOTICES, with_licenses
from tillhouse.llm.queries import license_findings


@pytest.mark.parametrize(
    ("expression", "postfix"),
    [
        ("a OR b AND c WITH x", "a b c x WITH AND OR"),
        ("(a or b) and c", "a b OR c AND"),
        ("a AND b AND ((c))", "a b AND c AND"),
        ("GPL-2.0+ or MIT, see the file (below)", "GPL-2.0+ MIT OR"),
        ("a) OR b", "a"),
    ],
)
def test_to_postfix_respects_precedence_and_parentheses(expression, postfix):
    assert to_postfix(expression) == postfix.split()


@pytest.mark.parametrize(
    ("expression", "terms"),
    [
        ("MIT OR GPL-3.0-only", "permissive"),
        ("MIT AND GPL-3.0-or-later", "copyleft"),
        ("GPL-2.0 WITH Classpath-exception-2.0", "weak-copyleft"),
        ("AGPL-3.0 with no exceptions", "copyleft"),
        ("GPL-2.0 WITH Made-up-exception", "copyleft"),
        ("Apache-2.0 WITH LLVM-exception", "permissive"),
        ("MIT OR BSD-3-Clause AND CC-BY-NC-SA-4.0", "permissive"),
        ("(MIT OR BSD-3-Clause) AND CC-BY-NC-SA-4.0", "restricted"),
        ("LicenseRef-Own AND MIT", "unknown"),
        ("(" * 5000 + "MIT" + ")" * 5000, "permissive"),
    ],
    ids=lambda value: value[:40],
)
def test_expression_evaluates_to_license_category(expression, terms):
    assert LICENSE_CATEGORIES[evaluate_expression(expression).freedom] == terms


@pytest.mark.parametrize(
    "expression", ["", "MIT OR", "AND MIT", "(MIT", "()", "(MIT OR ISC) WITH x"]
)
def test_rejects_malformed_expression(expression):
    with pytest.raises(ValueError):
        evaluate_expression(expression)


def test_license_family_matches_whole_identifier_prefix():
    assert list(map(family_of, ["MIT-0", "GPLv2", "mitigation", "CC-BY-SA-4.0"])) == [
        "mit",
        "gpl",
        "other",
        "cc-by-sa",
    ]


def test_finds_all_notice_phrase_occurrences(spark):
    rng = random.Random(0)
    words = [
        "MIT",
        "License",
        "apache",
        "general",
        "Public",
        "lesser",
        "cc",
        "BY",
        "nc",
        "émit",
        "license\u00a0",
        "2",
    ]
    separators = [" ", "\n", "-", "_\x00", ". "]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(400))
        for _ in range(30)
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(texts),
        (99, "word " * 200_000 + "mit license"),
    ]
    result = with_licenses(with_conflicting_columns(make_corpus(spark, rows)))
    for row in result.select("text", "n_words", "notices").collect():
        tokens = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (row.text or "").encode().lower().decode(),
        )
        candidates = (
            (i, " ".join(tokens[i : i + size]))
            for i in range(len(tokens))
            for size in range(1, 5)
        )
        assert row.n_words == len(tokens)
        assert sorted((n.word, n.phrase) for n in row.notices) == sorted(
            {c for c in candidates if c[1] in NOTICES}
        )
    assert_conflicting_columns_preserved(
        result, replaced=["labels", "n_words", "score"]
    )
    assert with_licenses(make_corpus(spark, [])).count() == 0


def test_derives_labels_terms_and_score_from_spdx_tags_and_notices(spark):
    # Synthetic license statements.
    cases = {
        "/* SPDX-License-Identifier: (GPL-2.0 OR MIT) */\nOR ISC": (
            ["gpl", "mit"],
            "permissive",
            1.0,
        ),
        "é spdx-license-identifier: MIT --> SPDX-License-Identifier: MPL-2.0": (
            ["mit", "mpl"],
            "weak-copyleft",
            1.0,
        ),
        "SPDX-License-Identifier: MIT OR": ([], "unknown", 0.0),
        "SPDX-License-Identifier": ([], "unknown", 0.0),
        "the GNU Lesser General\nPublic License": (["lgpl"], "weak-copyleft", 0.5),
        "MIT License. Photos: CC BY-NC 4.0": (["cc-by-nc", "mit"], "restricted", 0.75),
        "Creative Commons Attribution-NoDerivs 3.0": (["cc-by-nd"], "restricted", 0.5),
        "Creative Commons Attribution Non-Commercial": (
            ["cc-by-nc"],
            "restricted",
            0.5,
        ),
        "Creative Commons Attribution-Share Alike License": (
            ["cc-by-sa"],
            "copyleft",
            0.5,
        ),
        "CC BY-SA-NC, or CC BY 4.0 NoDerivatives": (
            ["cc-by-nc", "cc-by-nd"],
            "restricted",
            0.75,
        ),
        "Creative Commons Attribution-NoRemix 4.0": (["cc"], "unknown", 0.5),
        "Creative Commons Attribution 4.0 (CC BY 4.0)": (["cc-by"], "permissive", 0.75),
        "keep me in cc by email": ([], None, 0.0),
        "All rights reserved.": (["proprietary"], "restricted", 0.5),
        "All rights reserved.\nRedistribution and use in source and binary forms": (
            ["bsd"],
            "permissive",
            0.5,
        ),
        "All rights reserved.\nSPDX-License-Identifier: BSD-3-Clause": (
            ["bsd"],
            "permissive",
            1.0,
        ),
        "mit der Lizenz": ([], None, 0.0),
    }
    scanned = with_licenses(make_corpus(spark, enumerate(cases))).collect()
    assert {row.text: (row.labels, row.terms, row.score) for row in scanned} == cases


def test_base_notices_match_sql_definition(spark):
    source = generated_source("sf0.01")
    findings = license_findings(spark, source)
    expected = run_sql_definition(source, "base_license_notices")
    assert_same_rows(findings.select(*expected.column_names), expected)
    labeled_rows = findings.where("n_base > 0").collect()
    assert labeled_rows and all(
        set(row.base_labels.split(",")) <= set(row.labels.split(","))
        for row in labeled_rows
    )
