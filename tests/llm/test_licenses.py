"""The license statements in these tests are synthetic."""

import random
import re
from collections import Counter
from re import _parser

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, ascii_lower, documents
from vecspark.llm.license_rules import RULES, LicenseRule
from vecspark.llm.licenses import scan_licenses

LICENSE_STATEMENTS = {
    "Released under the MIT\nLicense.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "See the GNU Lesser General Public License v2.1 or later": ["lgpl-2.1-or-later"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by",
        "cc-by-nc-sa",
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "This is not licensed under the GPL v3, but under the BSD 3-Clause License": [
        "bsd-3-clause"
    ],
    "It is not released under the MIT license": ["mit"],
    "Das Buch mit Lizenz; submit license; émit license; mit_license_plateé": ["mit"],
    "The story is not in the public domain and takes artistic license": [],
}


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_matches(text, rules=RULES):
    """Return (first_word, last_word, rule, suppressed) tuples by running every rule and comparing matches pairwise."""
    normalized = f" {' '.join(tokenize_words(text))} "
    matches = []
    for rule_idx, rule in enumerate(rules):
        for hit in re.finditer(f" (?:{rule.pattern})(?= )", normalized):
            matches.append(
                (
                    normalized.count(" ", 0, hit.start()),
                    normalized.count(" ", 0, hit.end()) - 1,
                    rule_idx,
                )
            )

    def suppresses(a, b):
        if rules[a[2]].priority != rules[b[2]].priority:
            return (
                rules[a[2]].priority > rules[b[2]].priority
                and a[0] <= b[1]
                and b[0] <= a[1]
            )
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])

    return tuple(
        (*match, any(suppresses(other, match) for other in matches))
        for match in sorted(matches)
    )


def generate_matching_text(pattern, rng):
    """Generate a random string that matches a parsed regex pattern."""
    handlers = {
        "LITERAL": chr,
        "IN": lambda options: generate_matching_text([rng.choice(options)], rng),
        "BRANCH": lambda branch: generate_matching_text(rng.choice(branch[1]), rng),
        "MAX_REPEAT": lambda repeat: "".join(
            generate_matching_text(repeat[2], rng)
            for _ in range(rng.randint(*repeat[:2]))
        ),
    }
    return "".join(handlers[str(opcode)](argument) for opcode, argument in pattern)


def generate_rule_samples(rule, count):
    rng = random.Random(rule.pattern)
    return [
        generate_matching_text(_parser.parse(rule.pattern), rng) for _ in range(count)
    ]


def detections(row):
    return tuple(
        (match.first_word, match.last_word, match.rule, match.suppressed)
        for match in row.detections
    )


def test_every_rule_match_contains_rule_keyword():
    assert len(RULES) > 250
    for rule in RULES:
        for text in generate_rule_samples(rule, 40):
            assert (
                rule.keyword in tokenize_words(text)
                and " ".join(tokenize_words(text)) == text
            ), rule


def test_labels_and_scores_license_statements(spark):
    rows_by_id = {
        row.doc_id: row
        for row in scan_licenses(
            documents(spark, list(enumerate(LICENSE_STATEMENTS)))
        ).collect()
    }
    assert [
        rows_by_id[doc_id].labels for doc_id in range(len(LICENSE_STATEMENTS))
    ] == list(LICENSE_STATEMENTS.values())
    assert [rows_by_id[doc_id].score for doc_id in (0, 4, 6, 8)] == [0.8, 1.0, 0.0, 0.0]


def test_all_rules_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    phrases = [text for rule in RULES for text in generate_rule_samples(rule, 2)]
    rng.shuffle(phrases)
    texts = [
        rng.choice([" ", ".\n", " and "]).join(phrases[start : start + 6])
        for start in range(0, len(phrases), 6)
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(None, "MIT License")] * 2,
        (800, f"{LONG_TEXT} cc by cc by"),
    ]
    scanned_rows = scan_licenses(
        documents(spark, rows, ["labels", "rule", "score"])
    ).collect()
    expected = Counter(
        (doc_id, len(tokenize_words(text)), brute_force_matches(text))
        for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, row.n_words, detections(row)) for row in scanned_rows)
        == expected
    )
    assert {match.rule for row in scanned_rows for match in row.detections} == set(
        range(len(RULES))
    )


def test_overlapping_custom_rules_match_brute_force(spark):
    rng = random.Random(1)
    patterns = [" ".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(14)]
    rules = [
        LicenseRule(
            pattern, pattern[0], pattern, rng.randint(0, len(pattern) // 3), 0.5
        )
        for pattern in patterns
    ]
    rows = [(doc_id, " ".join(rng.choices("aabbc", k=25))) for doc_id in range(40)]
    scanned_rows = scan_licenses(documents(spark, rows), rules).collect()
    assert {row.doc_id: detections(row) for row in scanned_rows} == {
        doc_id: brute_force_matches(text, rules) for doc_id, text in rows
    }


def test_handles_many_matches_and_empty_table(spark):
    scanned_df = scan_licenses(documents(spark, [(1, "cc by " * 50_000)]))
    assert tuple(scanned_df.selectExpr("size(detections)", "labels").first()) == (
        50_000,
        ["cc-by"],
    )
    assert scan_licenses(documents(spark, [])).collect() == []
