"""Tests for the quality rules and their evaluation order."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from auditlake.llm import quality
from auditlake.llm.blocklists import INSULTS, make_blocklist_rule
from auditlake.llm.queries import quality_report, read_table
from tests.llm.corpora import (
    sort_rows,
    edge_case_rows,
    generate_words,
    text_of,
    split_words,
)

CLEAN_WORDS = generate_words(1, 120)
# Synthetic texts, each keyed by the rule it is designed to violate.
LOW_QUALITY_TEXTS = {
    "too_few_words": text_of(CLEAN_WORDS[:49]),
    "repeated_phrases": text_of(
        CLEAN_WORDS[:31], generate_words(2, 58), CLEAN_WORDS[:31]
    ),
    "short_words": " ".join(a + b for a in "abcdefgh" for b in "abcdefgh"),
    "long_words": " ".join(word * 3 for word in CLEAN_WORDS),
    "symbols": text_of(CLEAN_WORDS) + "#" * 13,
    "digits": " ".join(f"{word}1234" for word in CLEAN_WORDS),
    "capitals": text_of(CLEAN_WORDS).upper(),
    "garbled": text_of(CLEAN_WORDS) + "�" * 7,
    "repeated_lines": text_of(CLEAN_WORDS)
    + "".join(
        f"\n{word}" for word in random.Random(0).choices(generate_words(3, 8), k=24)
    ),
    "bullet_lists": "\n".join(
        f"- {text_of(CLEAN_WORDS[i : i + 10])}" for i in range(0, 120, 10)
    ),
    "teasers": "\n".join(
        f"{text_of(CLEAN_WORDS[i : i + 10])}..." for i in range(0, 120, 10)
    ),
    "abuse": text_of(CLEAN_WORDS, ["Idiot!", "loser"]),
}


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_metrics_match_brute_force(spark, corpus):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é\n", "\n", " ", "#|\t", "c\r\n", "😀 "]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 120)))) for i in range(60)
    ]
    rows += [*edge_case_rows(), (100, "la " * 30_000)]
    report = quality_report(spark, corpus(rows)).collect()
    assert sort_rows(row[:7] for row in report) == sort_rows(
        reference_quality_metrics(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in report)
    assert [row.kept for row in report if row.doc_id == 9004] == [True]


def test_rules_reject_violations_and_accept_boundary_values(documents):
    boundary_texts = [
        text_of(CLEAN_WORDS[:50]),
        text_of(CLEAN_WORDS) + "#" * 12,
        text_of(CLEAN_WORDS[:30], generate_words(2, 60), CLEAN_WORDS[:30]),
    ]
    rules = (*quality.RULES, make_blocklist_rule("abuse", INSULTS))
    assessed = quality.assess_quality(
        documents(list(enumerate([*LOW_QUALITY_TEXTS.values(), *boundary_texts]))),
        rules,
    )
    assert [row.rejected_by for row in assessed.orderBy("doc_id").collect()] == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
        None,
    ]


def test_rules_are_ranked_by_marginal_rejections_per_second():
    cheap, redundant, expensive, noop = (
        quality.Rule(name, None) for name in ("cheap", "twin", "costly", "idle")
    )
    seconds_by_rule = {noop: 1.0, expensive: 4.0, redundant: 1.5, cheap: 1.0}
    ranked = quality.rank_rules(
        seconds_by_rule,
        {cheap: {0, 1, 2}, redundant: {0, 1, 2}, expensive: {3, 4, 5, 6}, noop: set()},
        11,
    )
    assert [estimate.rule for estimate in ranked] == [cheap, expensive, noop, redundant]
    assert ranked[1].rejected == 4 / 8


def test_later_rules_are_not_evaluated_on_rejected_documents(documents, monkeypatch):
    divide_by_zero_rule = quality.Rule(
        "fragile", lambda doc: lit(1) / doc["n_words"] > 1
    )
    rules = [quality.BASE_RULES[0], divide_by_zero_rule]
    monkeypatch.setattr(
        quality,
        "order_rules",
        lambda *_: [quality.RuleEstimate(rule, 1, 0) for rule in rules],
    )
    docs = documents(
        [(1, ""), (2, text_of(CLEAN_WORDS)), (2, text_of(CLEAN_WORDS)), (None, None)]
    )
    assert (
        quality.filter_by_quality(docs, rules).collect()
        == docs.where("doc_id = 2").collect()
    )


def test_duplicate_rule_names_raise(documents):
    with pytest.raises(ValueError, match="name of its own"):
        quality.filter_by_quality(documents([]), quality.BASE_RULES * 2)


def test_filter_decisions_agree_with_labels(spark, sample_folder):
    labelled = quality_report(spark, sample_folder).join(
        read_table(spark, sample_folder, "labels"), "doc_id"
    )
    matches_label = [
        row.kept == bool(row.quality)
        for row in labelled.where("NOT base_failed").collect()
    ]
    assert sum(matches_label) >= 0.99 * len(matches_label) > 0
