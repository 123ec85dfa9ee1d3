"""Tests for license detection."""

from __future__ import annotations

import random
import re

from auditlake.llm.license_templates import TEMPLATES
from auditlake.llm.licenses import find_licenses
from auditlake.llm.queries import license_report
from tests.llm.corpora import (
    sort_rows,
    lower_ascii,
    edge_case_rows,
    generate_words,
    text_of,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_phrase_matches(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrases_match_brute_force(spark, corpus):
    rng = random.Random(0)
    fragments = ["Under the ", "MIT ", "MİT ", "license, ", "mit-License"]
    fragments += ["Apache license\n", "version 2", ".0 ", "CC_BY ", "nc ", "é"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 60)))) for i in range(150)
    ]
    rows += [
        *edge_case_rows(),
        (200, "cc by nc " * 5000),
        (201, "mit license"),
        (202, "the mit license"),
    ]
    report = license_report(spark, corpus(rows)).collect()
    assert sort_rows(row[:6] for row in report) == sort_rows(
        reference_phrase_matches(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report
    )
    assert all(row.score == (1 if row.labels else 0) for row in report)


def test_detects_every_template_at_correct_offset(documents):
    rows = [
        (
            i,
            f"{text_of(generate_words(i, 30))} {template.text} {text_of(generate_words(i, 9))}",
        )
        for i, template in enumerate(TEMPLATES)
    ]
    for row in find_licenses(documents(rows)).collect():
        assert (30, row.doc_id, TEMPLATES[row.doc_id].label, 1.0) in map(
            tuple, row.notices
        )
        assert {notice.label for notice in row.notices} == {TEMPLATES[row.doc_id].label}


def test_edits_lower_score_and_key_phrases_are_required(documents):
    mit_text = next(
        template.text
        for template in TEMPLATES
        if template.label == "mit" and template.key_phrases
    )
    # The license text is deliberately altered for this test.
    edited = mit_text.replace("associated", "the other associated").replace(
        "person", "party"
    )
    reversed_meaning = mit_text.replace("without restriction", "only with consent")
    shuffled = " ".join(sorted(mit_text.split()))
    results = (
        find_licenses(documents(list(enumerate([edited, reversed_meaning, shuffled]))))
        .orderBy("doc_id")
        .collect()
    )
    assert [[notice.label for notice in row.notices] for row in results] == [
        ["mit"],
        [],
        [],
    ]
    assert 0.7 < results[0].notices[0].score < 1
